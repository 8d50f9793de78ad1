"""Game-chart reports: top platforms and publishers, genre shares, yearly peaks and matrices.

Each title-platform entry is one chart row with regional and global sales in
millions. Rows without a title, genre or platform are dropped first. The chart
is small per key but the jobs make no assumption about its size: every report
is one partial aggregate, and only bounded metadata (the pivot values) reaches
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import reshape
from quarry.operators.relational import top_k
from quarry.session import materialize
from quarry.sources.tables import read_table

REGIONS = [("North America", "na_sales"), ("Europe", "eu_sales"), ("Japan", "jp_sales"),
           ("Other", "other_sales")]
SALES = ["global_sales", "na_sales", "eu_sales", "jp_sales", "other_sales"]

# The chart's rows after the required-field filter, as a DuckDB view for the reference queries.
CHART_SQL = "(SELECT * FROM game_titles WHERE title IS NOT NULL AND genre IS NOT NULL AND platform IS NOT NULL)"
YEAR_SQL = "CASE WHEN regexp_full_match(trim(year), '[0-9]+') THEN trim(year)::INT END"


def chart(spark: SparkSession, root: str) -> DataFrame:
    """Chart rows that name a title, genre and platform."""
    g = read_table(spark, root, "game_titles")
    return g.filter(F.col("title").isNotNull() & F.col("genre").isNotNull() & F.col("platform").isNotNull())


def year_int(col: str = "year"):
    """Year text to INT when the trimmed text is all digits, else NULL."""
    t = F.trim(F.col(col))
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("int"))


def _sums():
    return [F.sum(c).alias(c) for c in SALES]


def _top_by_global(df: DataFrame, key: str, k: int) -> DataFrame:
    per = df.groupBy(key).agg(*_sums())
    return top_k(per, k, [F.desc("global_sales"), F.asc(key)]).select("rank", key, *SALES)


def platform_top_regions(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The ``k`` platforms with the highest global sales, with regional sums."""
    return _top_by_global(chart(spark, root), "platform", k)


PLATFORM_TOP_REGIONS_SQL = f"""
SELECT (row_number() OVER (ORDER BY global_sales DESC, platform))::INT AS rank, *
FROM (SELECT platform, sum(global_sales) AS global_sales, sum(na_sales) AS na_sales,
             sum(eu_sales) AS eu_sales, sum(jp_sales) AS jp_sales, sum(other_sales) AS other_sales
      FROM {CHART_SQL} GROUP BY platform)
ORDER BY global_sales DESC, platform LIMIT 15
"""


def _publishers(spark: SparkSession, root: str) -> DataFrame:
    return chart(spark, root).withColumn("publisher", F.coalesce("publisher", F.lit("Unknown")))


def publisher_top_regions(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The ``k`` best-selling publishers with regional sums and a '1,234M' label."""
    top = _top_by_global(_publishers(spark, root), "publisher", k)
    label = F.concat(F.format_number(F.round("global_sales", 0), 0), F.lit("M"))
    return top.withColumn("label", label)


def genre_share_of_total(spark: SparkSession, root: str, label_above: float = 3.0) -> DataFrame:
    """Per genre: sums, entry count, share of all global sales, and a label above 3 percent."""
    rows = chart(spark, root)
    total = rows.agg(F.sum("global_sales")).scalar()
    per = rows.groupBy("genre").agg(*_sums(), F.count(F.lit(1)).alias("title_count"))
    share = 100 * F.col("global_sales") / total
    per = per.withColumn("share_pct", share).withColumn(
        "label", F.when(F.col("share_pct") > label_above,
                        F.concat(F.format_string("%.1f", F.col("share_pct")), F.lit("%"))).otherwise(F.lit("")))
    # One row per genre: the ranking window runs over a handful of rows.
    ranked = per.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("global_sales"), F.asc("genre"))).cast("int"))
    return ranked.select("rank", "genre", *SALES, "title_count", "share_pct", "label")


GENRE_SHARE_OF_TOTAL_SQL = f"""
SELECT (row_number() OVER (ORDER BY global_sales DESC, genre))::INT AS rank, genre, global_sales,
       na_sales, eu_sales, jp_sales, other_sales, title_count, share_pct,
       CASE WHEN share_pct > 3 THEN printf('%.1f', share_pct) || '%' ELSE '' END AS label
FROM (SELECT genre, sum(global_sales) AS global_sales, sum(na_sales) AS na_sales, sum(eu_sales) AS eu_sales,
             sum(jp_sales) AS jp_sales, sum(other_sales) AS other_sales, count(*)::BIGINT AS title_count,
             100 * sum(global_sales) / (SELECT sum(global_sales) FROM {CHART_SQL}) AS share_pct
      FROM {CHART_SQL} GROUP BY genre)
"""


def overall_totals(spark: SparkSession, root: str) -> DataFrame:
    """Record count and global sales over every chart row with the required fields, any year."""
    return chart(spark, root).agg(F.count(F.lit(1)).alias("total_records"),
                                  F.sum("global_sales").alias("total_global_sales"))


def yearly_peak_report(spark: SparkSession, root: str, cutoff: int = 2016, report: bool = True) -> DataFrame:
    """Yearly sums up to ``cutoff`` with the single peak year marked (ties: earliest year).

    With ``report`` the overall totals (all rows after the required-field
    filter, any year) are printed; ``overall_totals`` returns them as a table.
    """
    rows = chart(spark, root).withColumn("year", year_int())
    if report:
        t = overall_totals(spark, root).first()
        print(f"records: {t['total_records']}, global sales: {t['total_global_sales']}")
    yearly = (rows.filter(F.col("year").isNotNull() & (F.col("year") <= cutoff))
              .groupBy("year").agg(*_sums()))
    # One row per year: a few dozen rows in the ranking window.
    best = F.row_number().over(Window.orderBy(F.desc("global_sales"), F.asc("year")))
    return yearly.select("year", *SALES, (best == 1).alias("is_peak"))


YEARLY_PEAK_REPORT_SQL = f"""
SELECT year, sum(global_sales) AS global_sales, sum(na_sales) AS na_sales, sum(eu_sales) AS eu_sales,
       sum(jp_sales) AS jp_sales, sum(other_sales) AS other_sales,
       row_number() OVER (ORDER BY sum(global_sales) DESC, year) = 1 AS is_peak
FROM (SELECT * REPLACE ({YEAR_SQL} AS year) FROM {CHART_SQL})
WHERE year IS NOT NULL AND year <= 2016 GROUP BY year
"""


def game_year_clean(spark: SparkSession, root: str) -> DataFrame:
    """Chart rows with required fields, integer year and missing publisher as 'Unknown'."""
    return chart(spark, root).select(
        "rank", "title", "platform", year_int().alias("year"), "genre",
        F.coalesce("publisher", F.lit("Unknown")).alias("publisher"), "global_sales")


GAME_YEAR_CLEAN_SQL = f"""
SELECT rank, title, platform, {YEAR_SQL} AS year, genre, coalesce(publisher, 'Unknown') AS publisher,
       global_sales FROM {CHART_SQL}
"""


def genre_platform_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Global sales by genre (rows) and platform (columns), empty cells 0."""
    cells = materialize(chart(spark, root).groupBy("genre", "platform").agg(F.sum("global_sales").alias("s")))
    platforms = reshape.distinct_values(cells, "platform")
    return reshape.pivot_sum(cells, "genre", "platform", "s", platforms,
                             [reshape.safe_name(p) for p in platforms], fill=0.0)


def region_genre_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Regional sales transposed: one row per region, one column per genre."""
    per_genre = materialize(chart(spark, root).groupBy("genre").agg(*[F.sum(c).alias(c) for _, c in REGIONS]))
    genres = reshape.distinct_values(per_genre, "genre")
    long = per_genre.select("genre", F.inline(F.array(*[
        F.struct(F.lit(name).alias("region"), F.lit(i).alias("_ord"), F.col(c).alias("s"))
        for i, (name, c) in enumerate(REGIONS)])))
    wide = reshape.pivot_sum(long.drop("_ord"), "region", "genre", "s", genres,
                             [reshape.safe_name(g) for g in genres], fill=0.0)
    return wide


def stacked_region_offsets(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """For the top ``k`` publishers, each region's sales and the running total of earlier regions."""
    top = _top_by_global(_publishers(spark, root), "publisher", k)
    long = top.select("publisher", F.inline(F.array(*[
        F.struct(F.lit(name).alias("region"), F.lit(i).alias("_ord"), F.col(c).alias("sales"))
        for i, (name, c) in enumerate(REGIONS)])))
    # Partitioned by publisher, at most four rows per window.
    w = Window.partitionBy("publisher").orderBy("_ord").rowsBetween(Window.unboundedPreceding, -1)
    return long.select("publisher", "region", "sales",
                       F.coalesce(F.sum("sales").over(w), F.lit(0.0)).alias("offset"))


def top_title_per_year(spark: SparkSession, root: str, cutoff: int = 2016) -> DataFrame:
    """Best-selling chart entry of each year up to ``cutoff`` (ties: lowest rank).

    ``max_by`` keeps one candidate per year in every task, so a busy year
    never has to be gathered in one place.
    """
    rows = chart(spark, root).withColumn("year", year_int()).filter(
        F.col("year").isNotNull() & (F.col("year") <= cutoff))
    key = F.struct(F.col("global_sales"), -F.col("rank"))
    best = F.max_by(F.struct("rank", "title", "platform", "publisher", "global_sales"), key)
    return rows.groupBy("year").agg(best.alias("b")).select("year", "b.*")


TOP_TITLE_PER_YEAR_SQL = f"""
SELECT year, rank, title, platform, publisher, global_sales
FROM (SELECT * REPLACE ({YEAR_SQL} AS year) FROM {CHART_SQL})
WHERE year IS NOT NULL AND year <= 2016
QUALIFY row_number() OVER (PARTITION BY year ORDER BY global_sales DESC, rank) = 1
"""


def genre_sales_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per genre: entries, population std and quartiles of global sales."""
    from quarry.operators.quantiles import exact_quantiles
    rows = chart(spark, root)
    g = F.col("global_sales")
    spread = rows.groupBy("genre").agg(F.count(F.lit(1)).alias("entries"), F.stddev_pop(g).alias("std_pop"))
    quartiles = exact_quantiles(rows, ["genre"], "global_sales", [0.25, 0.5, 0.75], ["p25", "median", "p75"])
    return spread.join(quartiles, "genre", "left").select("genre", "entries", "std_pop", "p25", "median", "p75")


GENRE_SALES_SPREAD_SQL = f"""
SELECT genre, count(*)::BIGINT AS entries, stddev_pop(global_sales) AS std_pop,
       quantile_cont(global_sales, 0.25) AS p25, quantile_cont(global_sales, 0.5) AS median,
       quantile_cont(global_sales, 0.75) AS p75
FROM {CHART_SQL} GROUP BY genre
"""


PUBLISHER_TOP_REGIONS_SQL = f"""
SELECT (row_number() OVER (ORDER BY global_sales DESC, publisher))::INT AS rank, *,
       format('{{:,}}', round(global_sales)::BIGINT) || 'M' AS label
FROM (SELECT coalesce(publisher, 'Unknown') AS publisher, sum(global_sales) AS global_sales,
             sum(na_sales) AS na_sales, sum(eu_sales) AS eu_sales, sum(jp_sales) AS jp_sales,
             sum(other_sales) AS other_sales
      FROM {CHART_SQL} GROUP BY 1)
ORDER BY global_sales DESC, publisher LIMIT 15
"""

STACKED_REGION_OFFSETS_SQL = f"""
WITH top AS (
  SELECT coalesce(publisher, 'Unknown') AS publisher, sum(na_sales) AS na, sum(eu_sales) AS eu,
         sum(jp_sales) AS jp, sum(other_sales) AS ot, sum(global_sales) AS g
  FROM {CHART_SQL} GROUP BY 1 ORDER BY g DESC, publisher LIMIT 15)
SELECT publisher, 'North America' AS region, na AS sales, 0.0 AS "offset" FROM top UNION ALL
SELECT publisher, 'Europe', eu, na FROM top UNION ALL
SELECT publisher, 'Japan', jp, na + eu FROM top UNION ALL
SELECT publisher, 'Other', ot, na + eu + jp FROM top
"""


def platform_publisher_side_by_side(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Top platforms and top publishers aligned by rank in one table (rows joined by position)."""
    from quarry.operators.relational import join_by_position
    p = platform_top_regions(spark, root, k).select("platform", F.col("global_sales").alias("platform_sales"),
                                                    F.col("rank").alias("_pr"))
    q = publisher_top_regions(spark, root, k).select("publisher", F.col("global_sales").alias("publisher_sales"),
                                                     F.col("rank").alias("_qr"))
    side = join_by_position(p, [F.col("_pr")], q, [F.col("_qr")], "position")
    return side.select(F.col("position").cast("int"), "platform", "platform_sales", "publisher", "publisher_sales")
