"""Column profiles computed in one or two passes over a table.

Each report unpivots the table to (column, value) pairs, which Spark pipelines
into a partial aggregation, so a report costs one scan and one small shuffle
whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import strip_all

# A number as text after removing ',' and '$': sign, digits, optional fraction and
# exponent, surrounding blanks allowed; also inf, infinity and nan in any case.
NUMBER_TEXT = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))\s*$"


def _long_form(df: DataFrame, columns: Sequence[str], as_text: bool) -> DataFrame:
    """(column_name, position, value) for every cell of the listed columns."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                      (F.col(c).cast("string") if as_text else F.col(c)).alias("value"))
             for i, c in enumerate(columns)]
    return df.select(F.inline(F.array(*cells)))


def null_report(df: DataFrame, decimals: int = 2) -> DataFrame:
    """NULL count and NULL share (percent) of every column, in one aggregate."""
    total = F.count(F.lit(1))
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    wide = df.agg(total.alias("_total"), *aggs)
    long = wide.select("_total", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.col(f"`{c}`").alias("null_count")) for i, c in enumerate(df.columns)])))
    return long.select(
        "column_name", "position", "null_count",
        F.round(F.try_divide(F.col("null_count") * 100.0, F.col("_total")), decimals).alias("null_pct"))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max per column."""
    from quarry.operators.quantiles import exact_quantiles
    long = _long_form(df, columns, as_text=False).withColumn("value", F.col("value").cast("double"))
    v = F.col("value")
    moments = long.groupBy("column_name", "position").agg(
        F.count(v).cast("long").alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    quartiles = exact_quantiles(long, ["column_name", "position"], "value", [0.25, 0.5, 0.75],
                                ["p25", "p50", "p75"])
    return (moments.join(quartiles, ["column_name", "position"], "left")
            .select("column_name", "position", "count", "mean", "std", "min", "p25", "p50", "p75", "max"))


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, distinct values, most frequent value (ties: smallest) and its frequency."""
    per_value = (_long_form(df, columns, as_text=True)
                 .groupBy("column_name", "position", "value").agg(F.count(F.lit(1)).alias("n")))
    present = F.col("value").isNotNull()
    rank_key = F.struct(F.col("value").isNull(), -F.col("n"), F.col("value"))
    return per_value.groupBy("column_name", "position").agg(
        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).cast("long").alias("count"),
        F.count_if(present).cast("long").alias("unique"),
        F.min_by(F.when(present, F.col("value")), rank_key).alias("top"),
        F.min_by(F.when(present, F.col("n")), rank_key).cast("long").alias("freq"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-NULL value and its share of the non-NULL rows."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count")).scalar()
    return counts.withColumn("share", F.col("count") / total)


def column_profile(text_df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Profile of columns read as text.

    Missing means NULL or blank after trimming. ``distinct`` counts exact
    non-missing texts. After removing ',' and '$' a column whose non-missing
    values all read as numbers is 'numeric' and gets min, max and mean (2
    decimals); otherwise it is 'text'. ``null_pct`` has one decimal.

    The cells are first reduced to one row per (column, exact text) with its
    row count, map-side; the text tests (trimming, number pattern, parsing)
    then run once per distinct text instead of once per row.
    """
    columns = list(columns or text_df.columns)
    per_value = (_long_form(text_df, columns, as_text=True)
                 .groupBy("column_name", "position", "value").agg(F.count(F.lit(1)).alias("n")))
    raw = F.col("value")
    missing = raw.isNull() | (strip_all(raw) == "")
    cleaned = F.regexp_replace(raw, "[,$]", "")
    is_number = cleaned.rlike(NUMBER_TEXT)
    number = F.when(~missing & is_number, F.trim(cleaned).try_cast("double"))
    flagged = per_value.select("column_name", "position", "n", missing.alias("missing"),
                               (~missing & ~is_number).alias("not_number"), number.alias("number"))
    present = ~F.col("missing")
    prof = flagged.groupBy("column_name", "position").agg(
        F.sum("n").alias("total"),
        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).alias("non_null"),
        F.count_if(present).alias("distinct"),
        F.count_if("not_number").alias("_bad"),
        F.min("number").alias("_min"), F.max("number").alias("_max"),
        (F.sum(F.col("number") * F.col("n")) / F.sum(F.when(F.col("number").isNotNull(), F.col("n"))))
        .alias("_mean"))
    numeric = (F.col("non_null") > 0) & (F.col("_bad") == 0)
    null_count = F.col("total") - F.col("non_null")
    return prof.select(
        "column_name", F.col("position").cast("int"), F.col("total").cast("long"),
        F.col("non_null").cast("long"), null_count.cast("long").alias("null_count"),
        F.round(null_count * 100.0 / F.col("total"), 1).alias("null_pct"),
        F.col("distinct").cast("long"),
        F.when(numeric, "numeric").otherwise("text").alias("type"),
        F.when(numeric, F.col("_min")).alias("min"),
        F.when(numeric, F.col("_max")).alias("max"),
        F.when(numeric, F.round("_mean", 2)).alias("mean"))


def missing_share(df: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Percent of missing values per top-level column and whether it exceeds ``threshold``.

    NULL is missing everywhere; text that is blank after trimming is missing
    too; a struct is missing only when the struct itself is NULL.
    """
    types = dict(df.dtypes)

    def missing(c: str) -> Column:
        col = F.col(c)
        if types[c] == "string":
            return col.isNull() | (strip_all(col) == "")
        return col.isNull()

    wide = df.agg(F.count(F.lit(1)).alias("_total"),
                  *[F.count_if(missing(c)).alias(f"_m{i}") for i, c in enumerate(df.columns)])
    long = wide.select("_total", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.col(f"_m{i}").alias("missing")) for i, c in enumerate(df.columns)])))
    pct = F.col("missing") * 100.0 / F.col("_total")
    return long.select("column_name", "position", pct.alias("missing_pct"),
                       (pct > threshold).alias("sparse"))
