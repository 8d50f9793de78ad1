"""Histograms and least-squares trends, aggregated on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(df: DataFrame, col: str, bins: int = 15) -> DataFrame:
    """Equal-width bins from min to max of the non-NULL values.

    Bin i spans [lo + (i-1)*(hi-lo)/bins, lo + i*(hi-lo)/bins); the last bin
    also holds hi. When all values are equal the range is widened by 0.5 each
    side. Empty bins are kept with count 0; no values gives no rows. Counting
    is a partial aggregate per bin; only the bounds row and the bin counts
    (``bins`` rows) are joined.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    b = F.lit(bins)
    bounds = vals.agg(F.min("v").alias("_min"), F.max("v").alias("_max")).filter(
        F.col("_min").isNotNull()).select(
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"))
    # The bounds reach the tasks as scalar subqueries: one value each, no join.
    lo_s = bounds.select("lo").scalar()
    hi_s = bounds.select("hi").scalar()

    def lower(i, lo, hi):
        return lo + (i - 1) * (hi - lo) / b

    def upper(i, lo, hi):
        return lo + i * (hi - lo) / b

    v = F.col("v")
    # A first guess from arithmetic, then corrected against the exact edges.
    guess = F.least(F.greatest(F.floor((v - lo_s) / (hi_s - lo_s) * b) + 1, F.lit(1)), b).cast("int")
    g = vals.withColumn("_g", guess)
    g = g.withColumn("_g", F.when((F.col("_g") > 1) & (v < lower(F.col("_g"), lo_s, hi_s)), F.col("_g") - 1)
                     .otherwise(F.col("_g")))
    g = g.withColumn("_g", F.when((F.col("_g") < b) & (v >= upper(F.col("_g"), lo_s, hi_s)), F.col("_g") + 1)
                     .otherwise(F.col("_g")))
    counts = g.groupBy(F.col("_g").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("lo", "hi", F.explode(F.sequence(F.lit(1), b)).alias("bin"))
    lo, hi = F.col("lo"), F.col("hi")
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int"), lower(F.col("bin"), lo, hi).alias("lower"),
                    upper(F.col("bin"), lo, hi).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def linear_trend(df: DataFrame, x: str, y: str, points: int = 100) -> DataFrame:
    """Least-squares fit y = slope*x + intercept over complete pairs, with fitted points.

    ``regr_slope`` / ``regr_intercept`` are algebraic aggregates (running
    sums), so the fit is one partial aggregate. No rows when fewer than two
    distinct x values exist.
    """
    pairs = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    fit = pairs.agg(F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
                    F.min("x").alias("_lo"), F.max("x").alias("_hi")).filter(F.col("_hi") > F.col("_lo"))
    p = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    xs = F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / F.lit(points - 1)
    return p.select(F.col("point").cast("int"), xs.alias("x"),
                    (F.col("slope") * xs + F.col("intercept")).alias("y"), "slope", "intercept")
