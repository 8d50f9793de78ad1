"""Cleaning steps: fills, deduplication flags, value fixes and caps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_from_lookup(df: DataFrame, col: str, key: str, lookup: DataFrame,
                     lookup_key: str, lookup_value: str, out: str | None = None) -> DataFrame:
    """Fill NULLs of ``col`` with the lookup's value for the row's ``key``; unmapped stays NULL.

    The lookup must hold one row per key. Small lookups are broadcast by the
    planner from their measured size; large ones are shuffled.
    """
    lk = lookup.select(F.col(lookup_key).alias("_lk"), F.col(lookup_value).alias("_lv"))
    joined = df.join(lk, df[key] == lk["_lk"], "left")
    return joined.withColumn(out or col, F.coalesce(F.col(col), F.col("_lv"))).drop("_lk", "_lv")


def group_median(df: DataFrame, key: str, col: str, name: str = "_median") -> DataFrame:
    """Exact median (linear interpolation) of non-NULL ``col`` per ``key``, one row per key with values.

    Goes through ``quarry.operators.quantiles``: values are counted per
    (key, value) map-side, so a key holding a large share of the rows is
    reduced before any shuffle, and no task has to hold all of a key's
    distinct values.
    """
    from quarry.operators.quantiles import exact_quantiles
    return exact_quantiles(df.filter(F.col(key).isNotNull()), [key], col, [0.5], [name])


def fill_group_median(df: DataFrame, key: str, col: str, out: str | None = None,
                      stats_from: DataFrame | None = None) -> DataFrame:
    """Fill NULL ``col`` with the median of its group; a group without values stays NULL."""
    medians = group_median(stats_from if stats_from is not None else df, key, col)
    return (df.join(medians, key, "left")
            .withColumn(out or col, F.coalesce(F.col(col), F.col("_median"))).drop("_median"))


def clip_upper(col: Column, cap: Column) -> Column:
    """``cap`` where ``col`` exceeds it; NULL stays NULL (``least`` would not keep NULL)."""
    return F.when(col > cap, cap).otherwise(col)


def quantile_of(df: DataFrame, col: str, q: float) -> Column:
    """Exact quantile (linear interpolation at q*(n-1)) of a whole column, as a scalar subquery.

    See ``quarry.operators.quantiles``: per-value counts with running totals
    over range partitions. NULL when the column has no values.
    """
    from quarry.operators.quantiles import exact_quantiles
    return exact_quantiles(df, [], col, [q], ["_q"]).select("_q").scalar()


def replace_values(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Whole-value replacement; other values unchanged."""
    if not mapping:
        return df
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return df.withColumn(col, F.coalesce(F.try_element_at(m, F.col(col)), F.col(col)))


def flag_repeats(df: DataFrame, pair: Sequence[str], flag: str = "is_repeat",
                 shared: str = "shares_pair") -> DataFrame:
    """One row per input row, with two flags.

    ``flag``: within k identical rows, k-1 are true. ``shared``: the row's
    ``pair`` values (NULLs equal) occur on two or more rows. Identical rows are
    collapsed with a count and re-expanded at the end; the pair counts are a
    separate narrow aggregate of the input (two columns, combined map-side).
    No window has to hold a hot key's rows, and the wide row aggregate is
    computed once.
    """
    cols = df.columns
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
    pair_counts = df.groupBy(*pair).agg(F.count(F.lit(1)).alias("_pk"))
    pc = pair_counts.select(*[F.col(c).alias(f"_p_{c}") for c in pair], "_pk")
    cond = None
    for c in pair:
        e = copies[c].eqNullSafe(pc[f"_p_{c}"])
        cond = e if cond is None else cond & e
    joined = copies.join(pc, cond, "inner")
    return (joined.select(*cols, "_pk", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_i"))
            .select(*cols, (F.col("_i") > 1).alias(flag), (F.col("_pk") >= 2).alias(shared)))


def minmax_scale(df: DataFrame, col: str, out: str = "scaled") -> DataFrame:
    """(x - min) / (max - min) over the whole column; NULL when max equals min."""
    lo = df.agg(F.min(col)).scalar()
    hi = df.agg(F.max(col)).scalar()
    x = F.col(col).cast("double")
    return df.withColumn(out, F.try_divide(x - lo.cast("double"),
                                           F.when(hi != lo, hi.cast("double") - lo.cast("double"))))
