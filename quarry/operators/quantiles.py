"""Exact quantiles (linear interpolation at q*(n-1)) without sorting the values.

Values are counted in buckets that keep their order: first by magnitude, eight
buckets for each power of two, then by equal widths. Each group's running count
over its buckets shows which bucket holds a wanted rank. Only the values of that
bucket are counted again: one by one if they are few, else in 4,096 narrower
buckets. The input is read once for each count, two times unless a bucket holds
more than ``FEW`` values; store it first if it is costly to compute.

Counts are combined before they are shuffled, so a group with most of the rows
costs no more than others, and no task holds a group's values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import store_table

NARROWER = 4096
FEW = 100_000


def magnitude(v: Column) -> Column:
    """A whole number that grows with ``v``: its sign and power of two, in eighths. NaN comes last."""
    size = F.floor((F.least(F.log2(F.abs(v)), F.lit(1024.0)) + 1080) * 8).cast("int")
    return F.when(F.isnan(v), 1 << 20).when(v == 0, 0).when(v > 0, size).otherwise(-size)


def _counted(rows: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Per bucket of ``keys`` its least and greatest value, the values before it and after its end."""
    counts = rows.groupBy(*keys, bucket.alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_least"), F.max("_v").alias("_most"))
    end = F.sum("_c").over(Window.partitionBy(*keys).orderBy("_bucket"))
    return counts.withColumn("_end", end).withColumn("_begin", F.col("_end") - F.col("_c"))


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, qs: Sequence[float],
                    names: Sequence[str] | None = None) -> DataFrame:
    """One row per group (non-NULL group keys) with one column per quantile of non-NULL ``value``."""
    names = list(names or [f"q{i}" for i in range(len(qs))])
    keys = list(groups) or ["_g"]
    base = df if groups else df.withColumn("_g", F.lit(0))
    rows = base.select(*keys, F.col(value).cast("double").alias("_v")).dropna(subset=[*groups, "_v"])
    # Each quantile lies between two ranks; ``_part`` is how far towards the second.
    first = _counted(rows, keys, magnitude(F.col("_v"))).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*keys)))
    places = [F.lit(q) * (F.col("_n") - 1) for q in qs]
    ranks = F.array(*[F.struct(F.lit(2 * i + side).alias("_t"), rank(h).alias("_k"), (h - F.floor(h)).alias("_part"))
                      for i, h in enumerate(places) for side, rank in enumerate((F.floor, F.ceil))])
    inside = (F.col("_k") >= F.col("_begin")) & (F.col("_k") < F.col("_end"))
    asked = [*keys, "_t", "_part", (F.col("_k") - F.col("_begin")).alias("_k"), "_c", "_least", "_most"]
    found = store_table(first.select(*keys, "_begin", "_end", "_c", "_least", "_most", F.inline(ranks)).filter(
        inside).select(*asked), "quantile-ranks")
    done = found.filter("NOT _least < _most")
    while largest := found.filter("_least < _most").agg(F.max("_c")).first()[0]:
        left = found.filter("_least < _most").select(*keys, "_t", "_part", "_k", F.col("_least").alias("_lo"),
                                                     F.col("_most").alias("_hi"))
        v, lo, hi = F.col("_v"), F.col("_lo"), F.col("_hi")
        near = rows.join(left.select(*keys, "_lo", "_hi").distinct(), keys).filter((v >= lo) & (v <= hi))
        width = F.greatest(hi - lo, F.lit(5e-324))
        counts = _counted(near, [*keys, "_lo"], v if largest <= FEW else F.floor((v - lo) / width * NARROWER))
        found = left.join(counts, [*keys, "_lo"]).filter(inside).select(*asked)
        if largest <= FEW:
            done = done.unionByName(found)
            break
        found = store_table(found, "quantile-ranks")
        done = done.unionByName(found.filter("NOT _least < _most"))
    picks = done.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_t") == t, F.col("_least"))).alias(f"_v{t}") for t in range(2 * len(qs))],
        *[F.max(F.when(F.col("_t") == 2 * i, F.col("_part"))).alias(f"_p{i}") for i in range(len(qs))])
    return picks.select(*groups, *[
        (F.col(f"_v{2 * i}") + F.col(f"_p{i}") * (F.col(f"_v{2 * i + 1}") - F.col(f"_v{2 * i}"))).alias(n)
        for i, n in enumerate(names)])
