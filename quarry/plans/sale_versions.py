"""Reports that count each sale once, although the feed re-sends some lines later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import month_label, parse_mixed_date
from quarry.operators.quantiles import exact_quantiles
from quarry.operators.relational import for_lookup
from quarry.plans.api import ORDER_PAGE_SCHEMA, usable_bodies
from quarry.plans.sales import SALE_DAY_SQL, SALE_VALUES
from quarry.session import store_table
from quarry.sources.tables import read_table

PLACE = ["feed_file", "line_no", "received_at"]


def with_sale(lines: DataFrame, resend_prefix: str = "resend_", columns: Sequence[str] = SALE_VALUES) -> DataFrame:
    """Distinct feed lines with ``columns`` and ``sale``, the (received_at, feed_file, line_no) of the first line of their sale.

    A re-sent line belongs to the latest regular line with the same sale values
    that arrived before it; without one, re-sent lines of equal values are one
    sale. Only lines whose values were re-sent at all are compared; all
    others are sales of one line. These are shuffled once, to find copies, with
    the asked columns and a hash of the rest.
    """
    resent = F.element_at(F.split("feed_file", "/"), -1).startswith(resend_prefix)
    lines = lines.select(*PLACE, *SALE_VALUES).withColumns(
        {"_resent": F.coalesce(resent, F.lit(False)), "_values": F.xxhash64(*SALE_VALUES)})
    values = for_lookup(lines.filter("_resent").select("_values").distinct())
    kept = [*PLACE, *columns]
    rest = [] if set(SALE_VALUES) <= set(columns) else ["_values"]
    place = F.struct("received_at", "feed_file", "line_no")
    by_arrival = Window.partitionBy(*SALE_VALUES).orderBy(F.unix_micros(F.col("received_at").cast("timestamp")))
    before = by_arrival.rangeBetween(Window.unboundedPreceding, -1)
    so_far = by_arrival.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    regular = F.max(F.when(~F.col("_resent"), place)).over(before)
    orphan = F.min(F.when(F.col("_resent"), place)).over(so_far)
    compared = lines.join(values, "_values", "left_semi").distinct().select(
        *kept, F.when(F.col("_resent"), F.coalesce(regular, orphan)).otherwise(place).alias("sale"), F.lit(True).alias("compared"))
    single = lines.join(values, "_values", "left_anti").select(*kept, *rest).distinct().select(
        *kept, place.alias("sale"), F.lit(False).alias("compared"))
    return single.unionByName(compared)


def sales_feed_latest_lines(spark: SparkSession, root: str, resend_prefix: str = "resend_",
                            columns: Sequence[str] = SALE_VALUES) -> DataFrame:
    """Each sale in its last version, with the number of its lines."""
    lines = with_sale(read_table(spark, root, "sales_feed"), resend_prefix, columns)
    kept = [*PLACE, *columns]
    merged = lines.filter("compared").groupBy("sale").agg(
        F.max_by(F.struct(*kept), F.struct("received_at", "feed_file", "line_no")).alias("_last"),
        F.count(F.lit(1)).cast("int").alias("versions"))
    single = lines.filter("NOT compared").select(*kept, F.lit(1).alias("versions"))
    return single.unionByName(merged.select("_last.*", "versions"))


SALES_FEED_LATEST_LINES_SQL = """
WITH l AS (SELECT DISTINCT feed_file, line_no, received_at, product_id, sale_date, state, sales_office, department,
                  item_name, quantity, unit_price,
                  starts_with(split_part(feed_file, '/', -1), 'resend_') AS resent FROM sales_feed),
m AS (SELECT r.feed_file, r.line_no, o.feed_file AS sale_file, o.line_no AS sale_line,
             row_number() OVER (PARTITION BY r.feed_file, r.line_no
                                ORDER BY o.received_at DESC, o.feed_file DESC, o.line_no DESC) AS n
      FROM l r JOIN l o ON r.resent AND NOT o.resent AND o.received_at < r.received_at
       AND r.product_id IS NOT DISTINCT FROM o.product_id AND r.sale_date IS NOT DISTINCT FROM o.sale_date
       AND r.state IS NOT DISTINCT FROM o.state AND r.sales_office IS NOT DISTINCT FROM o.sales_office
       AND r.department IS NOT DISTINCT FROM o.department AND r.item_name IS NOT DISTINCT FROM o.item_name
       AND r.quantity IS NOT DISTINCT FROM o.quantity AND r.unit_price IS NOT DISTINCT FROM o.unit_price),
s AS (SELECT l.*, CASE WHEN resent THEN sale_file ELSE l.feed_file END AS sale_file,
             CASE WHEN resent THEN sale_line ELSE l.line_no END AS sale_line
      FROM l LEFT JOIN (SELECT * FROM m WHERE n = 1) m USING (feed_file, line_no)),
k AS (SELECT *, CASE WHEN sale_file IS NULL THEN
             {'a': product_id, 'b': sale_date, 'c': state, 'd': sales_office, 'e': department, 'f': item_name,
              'g': quantity, 'h': unit_price} END AS orphan FROM s)
SELECT feed_file, line_no, received_at, product_id, sale_date, state, sales_office, department, item_name, quantity,
       unit_price, (count(*) OVER (PARTITION BY sale_file, sale_line, orphan))::INT AS versions
FROM k
QUALIFY row_number() OVER (PARTITION BY sale_file, sale_line, orphan
                           ORDER BY received_at DESC, feed_file DESC, line_no DESC) = 1
"""


def supplier_range_report(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier: catalogue products, how many never sold, and the sales of the whole range."""
    amount = F.col("quantity") * F.col("unit_price")
    sold = sales_feed_latest_lines(spark, root, columns=["product_id", "quantity", "unit_price"]).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("quantity"), F.sum(amount).alias("revenue"))
    return read_table(spark, root, "products").select("product_id", "supplier").join(sold, "product_id", "left").groupBy(
        "supplier").agg(
        F.count(F.lit(1)).alias("products"), F.count_if(F.col("sales").isNull()).alias("unsold"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in (
            ("sales", "long"), ("quantity", "long"), ("revenue", "double"))])


SUPPLIER_RANGE_REPORT_SQL = f"""
WITH sold AS (SELECT product_id, count(*) AS sales, sum(quantity) AS quantity, sum(quantity * unit_price) AS revenue
              FROM ({SALES_FEED_LATEST_LINES_SQL}) GROUP BY product_id)
SELECT supplier, count(*)::BIGINT AS products, count(*) FILTER (sales IS NULL)::BIGINT AS unsold,
       coalesce(sum(sales), 0)::BIGINT AS sales, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM products LEFT JOIN sold USING (product_id) GROUP BY supplier
"""


def latest_web_orders(spark: SparkSession, root: str) -> DataFrame:
    """Web orders, each reference as it was fetched last; orders without a reference all stay."""
    pages = usable_bodies(read_table(spark, root, "api_payloads"), "/v2/orders").select(
        "payload_id", "fetched_at", F.posexplode(F.from_json("body", ORDER_PAGE_SCHEMA)["orders"]).alias("at", "o"))
    orders = pages.select(F.struct("fetched_at", "payload_id", "at").alias("version"), "o.*")
    fields = ["sale_date", "quantity", "unit_price"]
    last = orders.filter("order_ref IS NOT NULL").groupBy("order_ref").agg(
        F.max_by(F.struct(*fields), "version").alias("o")).select("o.*")
    return last.unionByName(orders.filter("order_ref IS NULL").select(*fields))


def channel_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sales, quantity and revenue per month of the stores and the web shop, with their share of the month."""
    fields = ["sale_date", "quantity", "unit_price"]
    store = sales_feed_latest_lines(spark, root, columns=fields).select(F.lit("store").alias("channel"), *fields)
    web = latest_web_orders(spark, root).select(F.lit("web").alias("channel"), *fields)
    totals = store.unionByName(web).groupBy(month_label(parse_mixed_date("sale_date")).alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0.0)).alias("revenue"))
    # Two rows a month at most.
    both = F.sum("revenue").over(Window.partitionBy("month"))
    return totals.withColumn("revenue_share", F.try_divide("revenue", both))


def chained_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price index per department, chained over the products priced in both months."""
    sold = sales_feed_latest_lines(spark, root, columns=["product_id", "sale_date", "unit_price"])
    # Stored, as the medians read them more than once.
    priced = store_table(sold.filter("unit_price > 0").select(
        "product_id", month_label(parse_mixed_date("sale_date")).alias("month"), "unit_price").filter(
        "month IS NOT NULL"), "priced-sales")
    catalogue = read_table(spark, root, "products").select("product_id", "department")
    medians = exact_quantiles(priced, ["product_id", "month"],
                              "unit_price", [0.5], ["price"])
    prices = store_table(medians.join(catalogue, "product_id"), "month-prices")
    by_month = Window.partitionBy("department").orderBy("month")  # one row a month
    months = prices.select("department", "month").distinct().withColumn("former", F.lag("month").over(by_month))
    before = prices.select("product_id", F.col("month").alias("former"), F.col("price").alias("former_price"))
    moved = prices.join(months, ["department", "month"]).join(before, ["product_id", "former"]).groupBy(
        "department", "month").agg(F.count(F.lit(1)).alias("matched"),
                                   F.avg(F.log(F.col("price") / F.col("former_price"))).alias("log_change"))
    steps = months.join(moved, ["department", "month"], "left").withColumn(
        "log_change", F.when(F.col("former").isNotNull(), F.coalesce("log_change", F.lit(0.0))))
    return steps.select("department", "month", F.coalesce("matched", F.lit(0)).alias("matched"),
                        F.exp("log_change").alias("change"),
                        (100 * F.exp(F.coalesce(F.sum("log_change").over(by_month), F.lit(0.0)))).alias("price_index"))


CHAINED_PRICE_INDEX_SQL = f"""
WITH p AS (SELECT department, s.product_id, strftime(day, '%Y-%m') AS month, median(unit_price) AS price
           FROM (SELECT product_id, unit_price, {SALE_DAY_SQL} AS day FROM ({SALES_FEED_LATEST_LINES_SQL})) s
           JOIN products USING (product_id) WHERE unit_price > 0 AND day IS NOT NULL GROUP BY ALL),
m AS (SELECT department, month, lag(month) OVER (PARTITION BY department ORDER BY month) AS former
      FROM (SELECT DISTINCT department, month FROM p)),
c AS (SELECT m.department, m.month, any_value(m.former) AS former, count(b.price)::BIGINT AS matched,
             avg(ln(a.price / b.price)) AS g
      FROM m JOIN p a ON a.department = m.department AND a.month = m.month
      LEFT JOIN p b ON b.product_id = a.product_id AND b.month = m.former GROUP BY m.department, m.month)
SELECT department, month, matched, CASE WHEN former IS NOT NULL THEN exp(coalesce(g, 0)) END AS change,
       100 * exp(sum(coalesce(g, 0)) OVER (PARTITION BY department ORDER BY month)) AS price_index
FROM c
"""
