"""Sales-feed jobs: monthly and weekly totals, cleaning, fills, flags and reports.

The feed arrives as CSV lines with dirty values: mixed date layouts, padded
or misspelt departments, missing states and prices, duplicated files and
re-sent lines. Every job reads the whole feed; keys such as one hot product are
reduced by partial aggregation before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import month_end, month_label, parse_mixed_date, week_ending_sunday
from quarry.functions.dates import day_name, month_name
from quarry.operators import clean, profile, reshape
from quarry.operators.relational import for_lookup, top_k
from quarry.operators.udf import GEOMETRIC_MEAN, LONGEST_RISE, Fold, fold_ordered
from quarry.session import materialize, output_path, store_table
from quarry.sources.published import publish
from quarry.sources.tables import read_table

# SQL (DuckDB dialect) for the four accepted sale-date layouts, used by the reference queries below.
SALE_DAY_SQL = """coalesce(
  CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN try_strptime(trim(sale_date), '%m/%d/%Y')::DATE END,
  CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(trim(sale_date), '%Y-%m-%d')::DATE END,
  CASE WHEN regexp_full_match(trim(sale_date), '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}')
       THEN try_strptime(trim(sale_date), '%B %d, %Y')::DATE END,
  CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{4}-[A-Za-z]{3}-[0-9]{2}')
       THEN try_strptime(trim(sale_date), '%Y-%b-%d')::DATE END)"""

# Department spellings corrected by the cleaning recipe (misspelling: correct name).
DEPARTMENT_FIXES = {
    "Electronis": "Electronics",
    "Stationary": "Stationery",
    "Clothng": "Clothing",
    "Grocey": "Grocery",
    "Home and Garden": "Home & Garden",
}


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sales_feed")


def _dated(feed: DataFrame) -> DataFrame:
    """Feed rows with a parsed date and a department (the input of the calendar reports)."""
    return (feed.withColumn("sale_day", parse_mixed_date("sale_date"))
            .filter(F.col("sale_day").isNotNull() & F.col("department").isNotNull()))


def _lines(feed: DataFrame, *cols: str) -> DataFrame:
    """One row per (feed_file, line_no) with the given columns.

    Copies of a line are identical, so a hash-aggregated ``distinct`` over the
    selected columns (which include the key) keeps exactly one row per line.
    """
    keep = ["feed_file", "line_no"] + [c for c in cols if c not in ("feed_file", "line_no")]
    return feed.select(*keep).distinct()


# ---------------------------------------------------------------- calendar reports

def quantity_by_department_month(spark: SparkSession, root: str) -> DataFrame:
    """Quantity sold per (yyyy-MM month, department as written); only months with sales."""
    dated = _dated(_feed(spark, root))
    return (dated.groupBy(month_label(F.col("sale_day")).alias("month"), "department")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity")))


QUANTITY_BY_DEPARTMENT_MONTH_SQL = f"""
SELECT strftime({SALE_DAY_SQL}, '%Y-%m') AS month, department,
       coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM sales_feed
WHERE {SALE_DAY_SQL} IS NOT NULL AND department IS NOT NULL
GROUP BY ALL
"""


def _month_cells(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """(department, month, quantity) cells and the sorted list of months that have rows."""
    cells = materialize(quantity_by_department_month(spark, root))
    months = reshape.distinct_values(cells, "month")
    return cells, months


def _month_column(month: str) -> str:
    return "m" + month.replace("-", "_")


def department_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Wide quantity report: department x month, with a Total column and a Total row.

    The raw rows are aggregated once to (department, month) cells; the
    margins are sums of those few cells (a cube over the cells), never a
    second pass over the feed.
    """
    cells, months = _month_cells(spark, root)
    cube = (cells.cube("department", "month")
            .agg(F.sum("quantity").alias("q"), F.grouping("department").alias("gd"),
                 F.grouping("month").alias("gm"))
            .select(F.when(F.col("gd") == 1, F.lit("Total")).otherwise(F.col("department")).alias("department"),
                    F.when(F.col("gm") == 1, F.lit("Total")).otherwise(F.col("month")).alias("month"),
                    "q", "gd"))
    names = [_month_column(m) for m in months] + ["Total"]
    # The grouping flag keeps the margin apart from a department that is called Total, and last.
    wide = reshape.pivot_sum(cube, ["gd", "department"], "month", "q", months + ["Total"], names, fill=0)
    return wide.orderBy("gd", "department").select("department", *[F.col(n).cast("long").alias(n) for n in names])


def department_month_long(spark: SparkSession, root: str) -> DataFrame:
    """Quantity per department and month over the full grid of both, empty cells 0.

    The grid comes from pivoting (absent cells become 0) and unpivoting, not from
    a cross join.
    """
    cells, months = _month_cells(spark, root)
    wide = reshape.pivot_sum(cells, "department", "month", "quantity", months, months, fill=0)
    return (reshape.unpivot(wide, ["department"], months, "month", "total_quantity")
            .withColumn("total_quantity", F.col("total_quantity").cast("long")))


def pivot_roundtrip_check(spark: SparkSession, root: str) -> DataFrame:
    """Stack the department x month table to long form, unstack it again, and compare."""
    cells, months = _month_cells(spark, root)
    names = [_month_column(m) for m in months]
    wide = reshape.pivot_sum(cells, "department", "month", "quantity", months, names, fill=0)
    wide = wide.select("department", *[F.col(n).cast("long").alias(n) for n in names])
    long = reshape.unpivot(wide, ["department"], names, "month", "value")
    back = reshape.pivot_sum(long, "department", "month", "value", names, names, fill=0)
    back = back.select("department", *[F.col(n).cast("long").alias(n) for n in names])
    equal = reshape.tables_equal(wide, back)
    n_departments = wide.agg(F.count(F.lit(1))).scalar()
    return wide.sparkSession.range(1).select(
        equal.alias("equal"), (n_departments * F.lit(len(names))).cast("long").alias("cells"))


def _calendar(dated: DataFrame, start, stop, step: str, name: str) -> DataFrame:
    """Every period label from ``start`` to ``stop`` of the data, as rows (derived, not typed in)."""
    bounds = dated.agg(start.alias("_a"), stop.alias("_b"))
    return bounds.select(F.explode(F.sequence("_a", "_b", F.expr(f"INTERVAL 1 {step}"))).alias(name))


def resample_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Total, average and count of quantities per calendar month (by month end), gaps included."""
    dated = _feed(spark, root).withColumn("sale_day", parse_mixed_date("sale_date")).filter(
        F.col("sale_day").isNotNull())
    per_month = materialize(dated.groupBy(F.trunc("sale_day", "month").alias("m"))
                            .agg(F.sum("quantity").alias("total"), F.count("quantity").alias("transactions")))
    cal = _calendar(per_month, F.min("m"), F.max("m"), "MONTH", "m")
    out = cal.join(per_month, "m", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    tx = F.coalesce(F.col("transactions"), F.lit(0)).cast("long")
    return out.select(month_end(F.col("m")).alias("month_end"), total.alias("total"),
                      F.try_divide(total.cast("double"), F.when(tx > 0, tx)).alias("average"),
                      tx.alias("transactions"))


RESAMPLE_MONTHLY_SALES_SQL = f"""
WITH d AS (SELECT date_trunc('month', {SALE_DAY_SQL}) AS m, quantity FROM sales_feed
           WHERE {SALE_DAY_SQL} IS NOT NULL),
agg AS (SELECT m, sum(quantity) AS total, count(quantity) AS tx FROM d GROUP BY m),
cal AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM agg)
SELECT last_day(cal.m) AS month_end, coalesce(total, 0)::BIGINT AS total,
       CASE WHEN coalesce(tx, 0) > 0 THEN total / tx END AS average,
       coalesce(tx, 0)::BIGINT AS transactions
FROM cal LEFT JOIN agg ON cal.m = agg.m
"""


def resample_weekly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Quantity per Monday-to-Sunday week labelled by its Sunday, empty weeks as 0."""
    dated = _feed(spark, root).withColumn("sale_day", parse_mixed_date("sale_date")).filter(
        F.col("sale_day").isNotNull())
    per_week = materialize(dated.groupBy(week_ending_sunday(F.col("sale_day")).alias("week_end"))
                           .agg(F.sum("quantity").alias("total")))
    cal = _calendar(per_week, F.min("week_end"), F.max("week_end"), "WEEK", "week_end")
    return (cal.join(per_week, "week_end", "left")
            .select("week_end", F.coalesce("total", F.lit(0)).cast("long").alias("total")))


RESAMPLE_WEEKLY_SALES_SQL = f"""
WITH d AS (SELECT {SALE_DAY_SQL} AS day, quantity FROM sales_feed WHERE {SALE_DAY_SQL} IS NOT NULL),
w AS (SELECT (date_trunc('week', day) + INTERVAL 6 DAY)::DATE AS week_end, sum(quantity) AS total
      FROM d GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end FROM w)
SELECT cal.week_end, coalesce(total, 0)::BIGINT AS total FROM cal LEFT JOIN w USING (week_end)
"""


def parse_sale_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each feed line with its parsed sale day and year, quarter, month and weekday names."""
    lines = _lines(_feed(spark, root), "sale_date")
    day = parse_mixed_date("sale_date")
    return lines.withColumn("sale_day", day).select(
        "feed_file", "line_no", "sale_date", "sale_day",
        F.year("sale_day").alias("year"), F.quarter("sale_day").alias("quarter"),
        month_name(F.col("sale_day")).alias("month_name"), day_name(F.col("sale_day")).alias("day_name"))


PARSE_SALE_DATES_SQL = f"""
SELECT DISTINCT feed_file, line_no, sale_date, {SALE_DAY_SQL} AS sale_day,
       year({SALE_DAY_SQL})::INT AS year, quarter({SALE_DAY_SQL})::INT AS quarter,
       monthname({SALE_DAY_SQL}) AS month_name, dayname({SALE_DAY_SQL}) AS day_name
FROM sales_feed
"""


# ---------------------------------------------------------------- cleaning

def clean_sales(feed: DataFrame, offices: DataFrame, fixes: Mapping[str, str] = DEPARTMENT_FIXES,
                clip_level: float = 0.95) -> DataFrame:
    """The cleaning recipe, step by step, as one plan.

    1. NULL state from the office lookup (exact office name).
    2. NULL unit price from the product's median price over all feed rows.
    3. sale_date to DATE (four layouts, else NULL).
    4. One row per distinct (product, date, state, office, department, item, quantity, price).
    5. Rename item_name -> product_name, unit_price -> price.
    6. Correct misspelt departments.
    7. Drop sales_office.
    8. Cap price at its ``clip_level`` quantile (computed after step 4).

    The rows after step 4 are stored in the shared checkpoint folder; the price
    cap reads only their price column.
    """
    step1 = clean.fill_from_lookup(feed, "state", "sales_office", offices, "office_name", "state")
    step2 = clean.fill_group_median(step1, "product_id", "unit_price", stats_from=feed)
    step3 = step2.withColumn("sale_date", parse_mixed_date("sale_date"))
    keys = ["product_id", "sale_date", "state", "sales_office", "department", "item_name",
            "quantity", "unit_price"]
    # The deduplicated rows feed both the price cap and the output: store
    # them once instead of running the fill, parse and dedup pipeline twice.
    step4 = store_table(step3.select(*keys).distinct(), "distinct-sales")
    step5 = step4.withColumnsRenamed({"item_name": "product_name", "unit_price": "price"})
    step6 = clean.replace_values(step5, "department", fixes)
    step7 = step6.drop("sales_office")
    cap = clean.quantile_of(step4, "unit_price", clip_level)
    step8 = step7.withColumn("price", clean.clip_upper(F.col("price"), cap))
    return step8.select("product_id", "sale_date", "state", "department", "product_name",
                        "quantity", "price")


def clean_sales_feed(spark: SparkSession, root: str, out_dir: str | None = None,
                     view: str = "clean_sales") -> DataFrame:
    """Clean the feed, write it as Parquet and return what was written.

    The rows replace those of earlier runs for everyone who reads the stored
    view ``view``. Each run writes a new folder, ``out_dir/clean_sales`` or a
    versioned sibling when an earlier run's output is there; nothing is deleted.
    """
    cleaned = clean_sales(_feed(spark, root), read_table(spark, root, "offices"))
    return publish(cleaned, view, output_path(spark, out_dir, "clean_sales"))


def fill_price_group_median(spark: SparkSession, root: str) -> DataFrame:
    """Missing unit prices filled with the median price of the same product."""
    feed = _feed(spark, root)
    lines = _lines(feed, "product_id", "unit_price")
    filled = clean.fill_group_median(lines, "product_id", "unit_price", out="price", stats_from=feed)
    return filled.select("feed_file", "line_no", "product_id", "unit_price", "price")


FILL_PRICE_GROUP_MEDIAN_SQL = """
WITH m AS (SELECT product_id, median(unit_price) AS med FROM sales_feed
           WHERE unit_price IS NOT NULL GROUP BY product_id),
l AS (SELECT DISTINCT feed_file, line_no, product_id, unit_price FROM sales_feed)
SELECT feed_file, line_no, l.product_id, unit_price, coalesce(unit_price, med) AS price
FROM l LEFT JOIN m USING (product_id)
"""


def fill_state_from_office(spark: SparkSession, root: str) -> DataFrame:
    """Missing states filled from the office table (exact office name)."""
    lines = _lines(_feed(spark, root), "sales_office", "state")
    return clean.fill_from_lookup(lines, "state", "sales_office", read_table(spark, root, "offices"),
                                  "office_name", "state", out="state_filled")


FILL_STATE_FROM_OFFICE_SQL = """
SELECT DISTINCT f.feed_file, f.line_no, f.sales_office, f.state, coalesce(f.state, o.state) AS state_filled
FROM sales_feed f LEFT JOIN offices o ON o.office_name = f.sales_office
"""


def flag_duplicate_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row, flagged as a repeat of an identical row and as sharing (product, date).

    A file and line number always stand for the same values, so the four
    columns returned are enough to tell copies.
    """
    lines = _feed(spark, root).select("feed_file", "line_no", "product_id", "sale_date")
    return clean.flag_repeats(lines, ["product_id", "sale_date"], "is_repeat", "shares_product_date")


def clip_quantity_quantile(spark: SparkSession, root: str, level: float = 0.95) -> DataFrame:
    """Quantities capped at their ``level`` quantile over the whole feed."""
    feed = _feed(spark, root)
    cap = clean.quantile_of(feed, "quantity", level)
    lines = _lines(feed, "quantity")
    return lines.select("feed_file", "line_no", "quantity", cap.alias("cap"),
                        clean.clip_upper(F.col("quantity").cast("double"), cap).alias("quantity_clipped"))


CLIP_QUANTITY_QUANTILE_SQL = """
WITH c AS (SELECT quantile_cont(quantity, 0.95) AS cap FROM sales_feed)
SELECT DISTINCT feed_file, line_no, quantity, cap,
       CASE WHEN quantity > cap THEN cap ELSE quantity END AS quantity_clipped
FROM sales_feed, c
"""


# ---------------------------------------------------------------- profiles and counts

def sales_null_report(spark: SparkSession, root: str) -> DataFrame:
    """NULL count and share per feed column; blank text counts as a value."""
    return profile.null_report(_feed(spark, root)).select("column_name", "null_count", "null_pct")


def sales_describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, std, min, quartiles, max of line_no, quantity and unit_price."""
    return profile.describe_numeric(_feed(spark, root), ["line_no", "quantity", "unit_price"]).drop("position")


SALES_DESCRIBE_NUMERIC_SQL = """
SELECT column_name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM (UNPIVOT (SELECT line_no::DOUBLE AS line_no, quantity::DOUBLE AS quantity, unit_price FROM sales_feed)
      ON line_no, quantity, unit_price INTO NAME column_name VALUE v)
GROUP BY column_name
"""

TEXT_COLUMNS = ["feed_file", "product_id", "sale_date", "state", "sales_office", "department", "item_name"]


def sales_describe_all(spark: SparkSession, root: str) -> DataFrame:
    """Per text column: non-NULL count, distinct values, most frequent value and its frequency."""
    return profile.describe_text(_feed(spark, root), TEXT_COLUMNS).drop("position")


def sales_feed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of the feed read as text (see ``profile.column_profile``)."""
    feed = _feed(spark, root)
    text = feed.select(*[F.col(c).cast("string").alias(c) for c in feed.columns])
    return profile.column_profile(text)


def department_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share per department value exactly as written; NULL left out."""
    return profile.value_counts(_feed(spark, root), "department")


DEPARTMENT_VALUE_COUNTS_SQL = """
SELECT department, count(*)::BIGINT AS count,
       count(*) / sum(count(*)) OVER () AS share
FROM sales_feed WHERE department IS NOT NULL GROUP BY department
"""


def distinct_office_states(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (office, state) pairs in the feed, NULL state included, with row counts."""
    return (_feed(spark, root).groupBy("sales_office", "state")
            .agg(F.count(F.lit(1)).alias("rows")))


DISTINCT_OFFICE_STATES_SQL = """
SELECT sales_office, state, count(*)::BIGINT AS rows FROM sales_feed GROUP BY ALL
"""


def office_conditional_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per office: totals over rows meeting conditions, in one aggregate."""
    q, p = F.col("quantity"), F.col("unit_price")
    elec = F.col("department") == "Electronics"
    return _feed(spark, root).groupBy("sales_office").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(q >= 10).cast("long").alias("big_lines"),
        F.coalesce(F.sum(F.when(elec, q * p)), F.lit(0.0)).alias("electronics_revenue"),
        F.max(F.when(elec & p.isNotNull(), q)).alias("max_electronics_quantity"),
        F.coalesce(F.bool_or(q < 0), F.lit(False)).alias("any_return"),
        F.coalesce(F.bool_and(p.isNotNull()), F.lit(True)).alias("all_priced"))


OFFICE_CONDITIONAL_TOTALS_SQL = """
SELECT sales_office, count(*)::BIGINT AS lines, count(*) FILTER (WHERE quantity >= 10)::BIGINT AS big_lines,
       coalesce(sum(quantity * unit_price) FILTER (WHERE department = 'Electronics'), 0)::DOUBLE
         AS electronics_revenue,
       max(quantity) FILTER (WHERE department = 'Electronics' AND unit_price IS NOT NULL)
         AS max_electronics_quantity,
       coalesce(bool_or(quantity < 0), false) AS any_return,
       bool_and(unit_price IS NOT NULL) AS all_priced
FROM sales_feed GROUP BY sales_office
"""


def above_average_price_sales(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines priced strictly above the feed's mean unit price."""
    feed = _feed(spark, root)
    avg = feed.agg(F.avg("unit_price")).scalar()
    return (_lines(feed, "product_id", "unit_price").filter(F.col("unit_price") > avg)
            .select("feed_file", "line_no", "product_id", "unit_price"))


ABOVE_AVERAGE_PRICE_SALES_SQL = """
SELECT DISTINCT feed_file, line_no, product_id, unit_price FROM sales_feed
WHERE unit_price > (SELECT avg(unit_price) FROM sales_feed)
"""


def top_products_by_revenue(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The ``k`` products with the highest revenue (ties: smaller id)."""
    per = _feed(spark, root).groupBy("product_id").agg(
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0.0)).alias("revenue"),
        F.count(F.lit(1)).alias("lines"))
    return top_k(per, k, [F.desc("revenue"), F.asc("product_id")]).select(
        "rank", "product_id", "revenue", "lines")


TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT (row_number() OVER (ORDER BY revenue DESC, product_id))::INT AS rank, product_id, revenue, lines
FROM (SELECT product_id, coalesce(sum(quantity * unit_price), 0)::DOUBLE AS revenue, count(*)::BIGINT AS lines
      FROM sales_feed GROUP BY product_id)
ORDER BY revenue DESC, product_id LIMIT 15
"""


def sample_sales(spark: SparkSession, root: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """A repeatable sample of ``min(n, lines)`` distinct feed lines without replacement.

    Lines are ranked by a seeded hash of their key, over range partitions, and
    the first ``n`` kept.
    """
    lines = _lines(_feed(spark, root), "product_id", "sale_date", "quantity", "unit_price")
    h = F.xxhash64(F.lit(seed), "feed_file", "line_no")
    order = [h, F.col("feed_file"), F.col("line_no")]
    from quarry.operators.ordinal import with_position
    return with_position(lines, order, "_pos").filter(F.col("_pos") <= n).drop("_pos")


def approx_price_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of unit price per product.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), so memory does not grow with a hot product's rows.
    """
    feed = _feed(spark, root).filter(F.col("unit_price").isNotNull())
    pct = F.percentile_approx("unit_price", [0.5, 0.95], accuracy)
    return (feed.groupBy("product_id").agg(F.count(F.lit(1)).alias("prices"), pct.alias("_p"))
            .select("product_id", "prices", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95")))


def price_histogram(spark: SparkSession, root: str, bins: int = 15) -> DataFrame:
    """Equal-width histogram of unit prices from min to max; last bin closed; empty bins kept."""
    from quarry.operators.stats import histogram
    return histogram(_feed(spark, root), "unit_price", bins)


def price_quantity_trend(spark: SparkSession, root: str, points: int = 100) -> DataFrame:
    """Least-squares line quantity ~ unit_price with ``points`` fitted points from min to max price."""
    from quarry.operators.stats import linear_trend
    return linear_trend(_feed(spark, root), "unit_price", "quantity", points)


def text_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Standardised forms of each distinct product name of the feed."""
    from quarry.functions.text import split_first, strip_all, title_words
    names = _feed(spark, root).select("item_name").distinct()
    trimmed = strip_all(F.col("item_name"))
    t = names.withColumn("trimmed", trimmed)
    first, rest = split_first(F.col("trimmed"), " ")
    return t.select(
        "item_name", "trimmed", title_words(F.col("trimmed")).alias("title"),
        F.upper("trimmed").alias("upper"), F.char_length("trimmed").alias("name_length"),
        F.substring("trimmed", 1, 3).alias("prefix3"), first.alias("first_word"),
        rest.alias("rest"), F.replace(F.col("trimmed"), F.lit("&"), F.lit("and")).alias("replaced"))


# ---------------------------------------------------------------- joins and set operations

def join_chain_sales(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines joined to the catalogue and the office table; revenue per (supplier, office state).

    Catalogue and office table are dimensions: the planner broadcasts them
    when their measured size is under the broadcast threshold and shuffles
    otherwise; the feed is never shuffled for the joins in the first case.
    """
    feed = _feed(spark, root).select("product_id", "sales_office", "quantity", "unit_price")
    products = read_table(spark, root, "products").select("product_id", "supplier")
    offices = read_table(spark, root, "offices").select(F.col("office_name").alias("sales_office"), "state")
    joined = feed.join(products, "product_id").join(offices, "sales_office")
    return joined.groupBy("supplier", "state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0.0)).alias("revenue"))


JOIN_CHAIN_SALES_SQL = """
SELECT p.supplier, o.state, count(*)::BIGINT AS lines, coalesce(sum(f.quantity * f.unit_price), 0)::DOUBLE AS revenue
FROM sales_feed f JOIN products p ON f.product_id = p.product_id JOIN offices o ON f.sales_office = o.office_name
GROUP BY p.supplier, o.state
"""


def unmatched_products(spark: SparkSession, root: str) -> DataFrame:
    """Product ids on one side only: sold but not catalogued, or catalogued but never sold."""
    sold = _feed(spark, root).groupBy("product_id").agg(F.count(F.lit(1)).alias("feed_rows"))
    catalogue = read_table(spark, root, "products").select("product_id").distinct()
    feed_only = sold.join(catalogue, "product_id", "left_anti").select(
        "product_id", F.lit("feed_only").alias("side"), "feed_rows")
    catalogue_only = catalogue.join(sold, "product_id", "left_anti").select(
        "product_id", F.lit("catalogue_only").alias("side"), F.lit(0).cast("long").alias("feed_rows"))
    return feed_only.unionByName(catalogue_only)


UNMATCHED_PRODUCTS_SQL = """
SELECT product_id, 'feed_only' AS side, count(*)::BIGINT AS feed_rows FROM sales_feed
WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT DISTINCT product_id, 'catalogue_only', 0::BIGINT FROM products
WHERE product_id NOT IN (SELECT product_id FROM sales_feed WHERE product_id IS NOT NULL)
"""


def product_set_ops(spark: SparkSession, root: str) -> DataFrame:
    """Union, intersection and difference of sold product ids and catalogue product ids."""
    from quarry.operators.relational import set_operations
    return set_operations(_feed(spark, root), read_table(spark, root, "products"), "product_id")


PRODUCT_SET_OPS_SQL = """
SELECT 'union' AS operation, product_id FROM (SELECT product_id FROM sales_feed UNION SELECT product_id FROM products)
UNION ALL
SELECT 'intersect', product_id FROM (SELECT product_id FROM sales_feed INTERSECT SELECT product_id FROM products)
UNION ALL
SELECT 'except', product_id FROM (SELECT product_id FROM sales_feed EXCEPT SELECT product_id FROM products)
"""


# ---------------------------------------------------------------- further reference queries (DuckDB dialect)

CLEAN_SALES_FEED_SQL = f"""
WITH med AS (SELECT product_id, median(unit_price) AS m FROM sales_feed WHERE unit_price IS NOT NULL
             GROUP BY product_id),
s1 AS (SELECT f.product_id, {SALE_DAY_SQL} AS sale_date, coalesce(f.state, o.state) AS state, f.sales_office,
              f.department, f.item_name, f.quantity, coalesce(f.unit_price, med.m) AS unit_price
       FROM sales_feed f LEFT JOIN offices o ON o.office_name = f.sales_office
       LEFT JOIN med ON med.product_id = f.product_id),
s4 AS (SELECT DISTINCT * FROM s1),
cap AS (SELECT quantile_cont(unit_price, 0.95) AS c FROM s4)
SELECT product_id, sale_date, state,
       CASE department WHEN 'Electronis' THEN 'Electronics' WHEN 'Stationary' THEN 'Stationery'
         WHEN 'Clothng' THEN 'Clothing' WHEN 'Grocey' THEN 'Grocery' WHEN 'Home and Garden' THEN 'Home & Garden'
         ELSE department END AS department,
       item_name AS product_name, quantity,
       CASE WHEN unit_price > cap.c THEN cap.c ELSE unit_price END AS price
FROM s4, cap
"""

DEPARTMENT_MONTH_LONG_SQL = f"""
WITH d AS (SELECT strftime({SALE_DAY_SQL}, '%Y-%m') AS month, department, quantity FROM sales_feed
           WHERE {SALE_DAY_SQL} IS NOT NULL AND department IS NOT NULL),
deps AS (SELECT DISTINCT department FROM d), months AS (SELECT DISTINCT month FROM d),
cells AS (SELECT department, month, sum(quantity) AS q FROM d GROUP BY ALL)
SELECT deps.department, months.month, coalesce(cells.q, 0)::BIGINT AS total_quantity
FROM deps CROSS JOIN months LEFT JOIN cells ON cells.department = deps.department AND cells.month = months.month
"""

SALES_NULL_REPORT_SQL = """
SELECT column_name, null_count::BIGINT AS null_count, round(100.0 * null_count / total, 2) AS null_pct
FROM (UNPIVOT (SELECT count(*) AS total,
        count(*) - count(feed_file) AS feed_file, count(*) - count(line_no) AS line_no,
        count(*) - count(received_at) AS received_at, count(*) - count(product_id) AS product_id,
        count(*) - count(sale_date) AS sale_date, count(*) - count(state) AS state,
        count(*) - count(sales_office) AS sales_office, count(*) - count(department) AS department,
        count(*) - count(item_name) AS item_name, count(*) - count(quantity) AS quantity,
        count(*) - count(unit_price) AS unit_price FROM sales_feed)
      ON COLUMNS(* EXCLUDE (total)) INTO NAME column_name VALUE null_count)
"""

SALES_DESCRIBE_ALL_SQL = """
WITH cells AS (
  UNPIVOT (SELECT feed_file, product_id, sale_date, state, sales_office, department, item_name FROM sales_feed)
  ON COLUMNS(*) INTO NAME column_name VALUE v),
names AS (SELECT unnest(['feed_file', 'product_id', 'sale_date', 'state', 'sales_office', 'department',
                         'item_name']) AS column_name),
counts AS (SELECT column_name, v, count(*) AS n FROM cells GROUP BY ALL),
agg AS (SELECT column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS "unique",
               arg_min(v, (-n, v)) AS top, max(n)::BIGINT AS freq FROM counts GROUP BY column_name)
SELECT names.column_name, coalesce(count, 0)::BIGINT AS count, coalesce("unique", 0)::BIGINT AS "unique", top, freq
FROM names LEFT JOIN agg USING (column_name)
"""

FLAG_DUPLICATE_SALES_SQL = """
SELECT feed_file, line_no, product_id, sale_date,
       row_number() OVER (PARTITION BY feed_file, line_no, received_at, product_id, sale_date, state, sales_office,
                                       department, item_name, quantity, unit_price) > 1 AS is_repeat,
       count(*) OVER (PARTITION BY product_id, sale_date) >= 2 AS shares_product_date
FROM sales_feed
"""

PRICE_HISTOGRAM_SQL = """
WITH v AS (SELECT unit_price AS x FROM sales_feed WHERE unit_price IS NOT NULL),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
bins AS (SELECT i AS bin, lo + (i - 1) * (hi - lo) / 15 AS lower, lo + i * (hi - lo) / 15 AS upper
         FROM b, range(1, 16) t(i))
SELECT bin::INT AS bin, lower, upper,
       (SELECT count(*) FROM v WHERE x >= lower AND (x < upper OR (bin = 15 AND x <= upper)))::BIGINT AS count
FROM bins
"""

PRICE_QUANTITY_TREND_SQL = """
WITH p AS (SELECT unit_price::DOUBLE AS x, quantity::DOUBLE AS y FROM sales_feed
           WHERE unit_price IS NOT NULL AND quantity IS NOT NULL),
f AS (SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, min(x) AS lo, max(x) AS hi FROM p
      HAVING count(DISTINCT x) >= 2)
SELECT i::INT AS point, lo + i * (hi - lo) / 99 AS x, slope * (lo + i * (hi - lo) / 99) + intercept AS y,
       slope, intercept
FROM f, range(0, 100) t(i)
"""

CSV_ROUNDTRIP_SQL = "SELECT * FROM sales_feed"

CSV_NULL_TOKENS_SQL = """
SELECT DISTINCT feed_file, line_no,
       CASE WHEN sale_date IN ('n/a', 'N/A', 'TBD', '') THEN NULL ELSE sale_date END AS sale_date,
       CASE WHEN state IN ('n/a', 'N/A', 'TBD', '') THEN NULL ELSE state END AS state,
       CASE WHEN department IN ('n/a', 'N/A', 'TBD', '') THEN NULL ELSE department END AS department,
       quantity, unit_price
FROM sales_feed
"""

CSV_ROW_WINDOW_SQL = """
SELECT feed_file, row_in_file::INT AS row_in_file, line_no, product_id, sale_date FROM (
  SELECT *, row_number() OVER (PARTITION BY feed_file ORDER BY line_no) AS row_in_file
  FROM (SELECT DISTINCT feed_file, line_no, product_id, sale_date FROM sales_feed))
WHERE row_in_file BETWEEN 3 AND 12
"""

CLUSTERED_WRITE_SQL = "SELECT * FROM sales_feed"

INCREMENTAL_SALES_INGEST_SQL = "SELECT * FROM sales_feed WHERE department = 'Electronics'"


# ---------------------------------------------------------------- further reports

def price_vs_product_median(spark: SparkSession, root: str) -> DataFrame:
    """Each feed line's price beside its product's median price: deviation, absolute and squared.

    The group statistic is an aggregate joined back to the rows (no window over
    a product, which could hold a large share of the feed).
    """
    feed = _lines(_feed(spark, root), "product_id", "unit_price")
    med = clean.group_median(_feed(spark, root), "product_id", "unit_price", "product_median")
    dev = F.col("unit_price") - F.col("product_median")
    return feed.join(med, "product_id", "left").select(
        "feed_file", "line_no", "product_id", "unit_price", "product_median", dev.alias("deviation"),
        F.abs(dev).alias("abs_deviation"), F.pow(dev, 2).alias("squared_deviation"))


PRICE_VS_PRODUCT_MEDIAN_SQL = """
WITH m AS (SELECT product_id, median(unit_price) AS product_median FROM sales_feed WHERE unit_price IS NOT NULL
           GROUP BY product_id),
l AS (SELECT DISTINCT feed_file, line_no, product_id, unit_price FROM sales_feed)
SELECT feed_file, line_no, product_id, unit_price, product_median, unit_price - product_median AS deviation,
       abs(unit_price - product_median) AS abs_deviation, pow(unit_price - product_median, 2) AS squared_deviation
FROM l LEFT JOIN m USING (product_id)
"""


def feed_head_tail(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first and the last ``n`` feed lines in arrival order (received_at, feed_file, line_no)."""
    lines = _lines(_feed(spark, root), "received_at", "product_id", "quantity")
    order = [F.col("received_at"), F.col("feed_file"), F.col("line_no")]
    head = lines.orderBy(*order).limit(n).withColumn("end", F.lit("head"))
    tail = lines.orderBy(*[c.desc() for c in order]).limit(n).withColumn("end", F.lit("tail"))
    return head.unionByName(tail).select("end", "received_at", "feed_file", "line_no", "product_id", "quantity")


FEED_HEAD_TAIL_SQL = """
(SELECT 'head' AS "end", received_at, feed_file, line_no, product_id, quantity
 FROM (SELECT DISTINCT * FROM sales_feed) ORDER BY received_at, feed_file, line_no LIMIT 5)
UNION ALL
(SELECT 'tail', received_at, feed_file, line_no, product_id, quantity
 FROM (SELECT DISTINCT * FROM sales_feed) ORDER BY received_at DESC, feed_file DESC, line_no DESC LIMIT 5)
"""


def sales_table_info(spark: SparkSession, root: str) -> DataFrame:
    """``info()`` of the feed: per column its position, type and non-NULL count, plus the row count."""
    feed = _feed(spark, root)
    types = dict(feed.dtypes)
    wide = feed.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in feed.columns])
    return wide.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                 F.col(c).alias("non_null")) for i, c in enumerate(feed.columns)]))).select(
        "position", "column_name", "data_type", "non_null", F.col("_rows").alias("rows"))


def product_sales_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Every product id of the catalogue or the feed, with catalogue fields and feed totals (full outer join)."""
    sold = _feed(spark, root).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("feed_rows"), F.sum("quantity").alias("quantity"))
    catalogue = read_table(spark, root, "products").select("product_id", "item_name", "department")
    return catalogue.join(sold, "product_id", "full").select(
        "product_id", "item_name", "department", F.coalesce("feed_rows", F.lit(0)).alias("feed_rows"),
        "quantity", F.col("item_name").isNotNull().alias("in_catalogue"))


PRODUCT_SALES_COVERAGE_SQL = """
SELECT coalesce(p.product_id, s.product_id) AS product_id, p.item_name, p.department,
       coalesce(s.feed_rows, 0)::BIGINT AS feed_rows, s.quantity, p.item_name IS NOT NULL AS in_catalogue
FROM products p FULL JOIN (SELECT product_id, count(*) AS feed_rows, sum(quantity) AS quantity FROM sales_feed
                           GROUP BY product_id) s ON p.product_id = s.product_id
"""


def price_entry_errors(spark: SparkSession, root: str, factor: float = 50.0) -> DataFrame:
    """Feed lines priced at ``factor`` times their product's median price or more (entry errors).

    The suggested correction divides by 100, the usual slip of a missing
    decimal point.
    """
    dev = price_vs_product_median(spark, root)
    ratio = F.try_divide(F.col("unit_price"), F.when(F.col("product_median") > 0, F.col("product_median")))
    return (dev.withColumn("ratio", ratio).filter(F.col("ratio") >= factor)
            .select("feed_file", "line_no", "product_id", "unit_price", "product_median", "ratio",
                    (F.col("unit_price") / 100).alias("corrected_price")))


PRICE_ENTRY_ERRORS_SQL = f"""
SELECT feed_file, line_no, product_id, unit_price, product_median, unit_price / product_median AS ratio,
       unit_price / 100 AS corrected_price
FROM ({PRICE_VS_PRODUCT_MEDIAN_SQL})
WHERE product_median > 0 AND unit_price / product_median >= 50
"""


def office_monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    """Per office and sale month: quantity sold, quantity returned (negative lines) and return lines."""
    dated = _feed(spark, root).withColumn("sale_day", parse_mixed_date("sale_date")).filter(
        F.col("sale_day").isNotNull())
    q = F.col("quantity")
    return dated.groupBy("sales_office", month_label(F.col("sale_day")).alias("month")).agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("long").alias("sold"),
        F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast("long").alias("returned"),
        F.count_if(q < 0).cast("long").alias("return_lines"))


OFFICE_MONTHLY_RETURNS_SQL = f"""
SELECT sales_office, strftime({SALE_DAY_SQL}, '%Y-%m') AS month,
       coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0)::BIGINT AS sold,
       coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0)::BIGINT AS returned,
       count(*) FILTER (WHERE quantity < 0)::BIGINT AS return_lines
FROM sales_feed WHERE {SALE_DAY_SQL} IS NOT NULL GROUP BY ALL
"""


SALE_VALUES = ["product_id", "sale_date", "state", "sales_office", "department", "item_name", "quantity",
               "unit_price"]


def resend_reconciliation(spark: SparkSession, root: str, resend_prefix: str = "resend_") -> DataFrame:
    """Each line of a re-sent file matched to the sale it repeats, with the delay between them.

    A re-sent line carries the same sale values (NULLs equal) as an earlier
    line of a regular file. This is an as-of match: within each group of equal
    sale values, rows are ordered by arrival and each re-sent line takes the
    latest regular line that arrived before it (``last`` ignoring NULLs over a
    running window). No pairs of lines are formed, so a common combination of
    values costs one sorted pass, not a quadratic join.
    """
    base_name = F.element_at(F.split("feed_file", "/"), -1)
    rows = _feed(spark, root).select("feed_file", "line_no", "received_at", *SALE_VALUES).withColumn(
        "_resend", base_name.startswith(resend_prefix)).withColumn("_values", F.xxhash64(*SALE_VALUES))
    # Few sales are ever re-sent: only lines whose values may match one are shuffled at all.
    resent = for_lookup(rows.filter("_resend").select("_values").distinct())
    rows = rows.join(resent, "_values", "left_semi").distinct()
    original = F.when(~F.col("_resend"), F.struct(F.col("feed_file").alias("file"), F.col("line_no").alias("line"),
                                                   F.col("received_at").alias("at")))
    w = (Window.partitionBy(*SALE_VALUES).orderBy("received_at", "feed_file", "line_no")
         .rowsBetween(Window.unboundedPreceding, -1))
    matched = rows.withColumn("_orig", F.last(original, ignorenulls=True).over(w)).filter("_resend")
    delay = F.timestamp_diff("MICROSECOND", F.col("_orig.at"), F.col("received_at")) / 1_000_000
    return matched.select(
        F.col("feed_file").alias("resend_file"), F.col("line_no").alias("resend_line"), "received_at",
        F.col("_orig.file").alias("original_file"), F.col("_orig.line").alias("original_line"),
        F.col("_orig.at").alias("original_received_at"), delay.alias("delay_seconds"),
        F.col("_orig").isNotNull().alias("matched"))


RESEND_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT feed_file, line_no, received_at, product_id, sale_date, state, sales_office, department,
                  item_name, quantity, unit_price,
                  starts_with(split_part(feed_file, '/', -1), 'resend_') AS resend FROM sales_feed),
w AS (SELECT *, last_value(CASE WHEN NOT resend THEN {'file': feed_file, 'line': line_no, 'at': received_at} END
                IGNORE NULLS) OVER (PARTITION BY product_id, sale_date, state, sales_office, department, item_name,
                quantity, unit_price ORDER BY received_at, feed_file, line_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS o FROM l)
SELECT feed_file AS resend_file, line_no AS resend_line, received_at, o.file AS original_file,
       o.line AS original_line, o.at AS original_received_at,
       (epoch_us(received_at) - epoch_us(o.at)) / 1e6 AS delay_seconds, o IS NOT NULL AS matched
FROM w WHERE resend
"""


def user_price_folds(spark: SparkSession, root: str, folds: Mapping[str, Fold] | None = None) -> DataFrame:
    """Each product's prices in order of arrival, folded by a user's own functions.

    By default into their geometric mean and the most prices in a row that each
    exceed the one before. Copies of a feed line count once.
    """
    prices = _feed(spark, root).select("product_id", "received_at", "feed_file", "line_no", "unit_price").filter(
        "unit_price > 0").dropDuplicates(["feed_file", "line_no"])
    return fold_ordered(prices, "product_id", ["received_at", "feed_file", "line_no"], "unit_price",
                        dict(folds or {"geometric_mean": GEOMETRIC_MEAN, "longest_rise": LONGEST_RISE}), "prices")


USER_PRICE_FOLDS_SQL = """
WITH p AS (SELECT DISTINCT product_id, received_at, feed_file, line_no, unit_price FROM sales_feed WHERE unit_price > 0),
b AS (SELECT *, coalesce(unit_price > lag(unit_price) OVER w, false) AS rises FROM p
      WINDOW w AS (PARTITION BY product_id ORDER BY received_at, feed_file, line_no)),
r AS (SELECT *, count(*) FILTER (NOT rises) OVER (
          PARTITION BY product_id ORDER BY received_at, feed_file, line_no ROWS UNBOUNDED PRECEDING) AS run FROM b),
n AS (SELECT product_id, run, count(*) AS length, sum(ln(unit_price)) AS logs FROM r GROUP BY ALL)
SELECT product_id, sum(length)::BIGINT AS prices, exp(sum(logs) / sum(length)) AS geometric_mean,
       max(length) AS longest_rise FROM n GROUP BY product_id
"""
