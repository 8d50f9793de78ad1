"""Customers and baskets of the web shop."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.orders import priced_lines
from quarry.session import output_path, store_table
from quarry.sources.tables import read_table

PERIODS = {"active_1": 1, "active_7": 7, "active_30": 30}
# 2^14 registers: a standard error of 0.8 percent in 16 kB a day.
SKETCH_BITS = 14


def daily_customers(orders: DataFrame) -> DataFrame:
    """One row a day: its orders and a sketch of its customers, which can be merged with those of other days."""
    return orders.groupBy(F.col("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("cust_pass", F.lit(SKETCH_BITS)).alias("customers"))


def active_in_periods(days: DataFrame, periods: Mapping[str, int] = PERIODS) -> DataFrame:
    """Different customers in the periods that end with each day, from the days' summaries alone.

    Each summary goes to the days whose periods hold it. A later day never changes an earlier one's row.
    """
    longest = max(periods.values())
    counted = days.select(F.posexplode(F.sequence("day", F.date_add("day", longest - 1))).alias("age", "day"), "orders", "customers")
    merged = counted.groupBy("day").agg(
        F.max(F.when(F.col("age") == 0, F.col("orders"))).alias("orders"),
        *[F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < length, F.col("customers")))).cast("double").alias(name)
          for name, length in periods.items()])
    return merged.filter("orders IS NOT NULL")


def active_customers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Customers active on each day with orders, and in the 7 and 30 days ending with it (within about 2 percent).

    The summaries are stored as ``out_dir/customer-days``; new days can be added to them.
    """
    path = output_path(spark, out_dir, "customer-days")
    daily_customers(read_table(spark, root, "raw_orders")).write.parquet(path)
    return active_in_periods(spark.read.parquet(path))


# Exact counts, for comparison within the sketches' error.
ACTIVE_CUSTOMERS_SQL = """
WITH d AS (SELECT order_date AS day, count(*)::BIGINT AS orders FROM raw_orders GROUP BY ALL),
c AS (SELECT DISTINCT order_date, cust_pass FROM raw_orders)
SELECT day, any_value(orders) AS orders, count(DISTINCT cust_pass) FILTER (order_date = day)::DOUBLE AS active_1,
       count(DISTINCT cust_pass) FILTER (order_date > day - 7)::DOUBLE AS active_7,
       count(DISTINCT cust_pass)::DOUBLE AS active_30
FROM d JOIN c ON order_date <= day AND order_date > day - 30 GROUP BY day
"""


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of different items in the same order, with how much more often than by chance they meet.

    Pairs are built inside each order's own item list, so orders are never joined with each other.
    """
    names = F.array_sort(F.array_distinct(F.transform("lines", lambda x: x["item_name"])))
    baskets = store_table(priced_lines(read_table(spark, root, "raw_orders")).select(names.alias("items")).filter(
        F.size("items") > 0), "baskets")
    single = store_table(baskets.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("n")), "item-orders")
    pairs = baskets.select(F.posexplode("items").alias("at", "item_a"), "items").select(
        "item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b")).groupBy(
        "item_a", "item_b").agg(F.count(F.lit(1)).alias("orders"))
    counted = pairs.join(single.select(F.col("item").alias("item_a"), F.col("n").alias("orders_a")), "item_a").join(
        single.select(F.col("item").alias("item_b"), F.col("n").alias("orders_b")), "item_b")
    lift = F.col("orders") * F.lit(float(baskets.count())) / F.col("orders_a") / F.col("orders_b")
    return counted.select("item_a", "item_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


ITEMS_BOUGHT_TOGETHER_SQL = r"""
WITH p AS (SELECT order_ref, coalesce(order_items, '') AS t,
                  '(?s)(.*?) x([0-9]+) @ ([0-9]+(?:\.[0-9]+)?)\s*(?:[,;]|\z)' AS item, '^[\s,;]+|[\s,;]+\z' AS edge FROM raw_orders),
n AS (SELECT order_ref, regexp_replace(unnest(regexp_extract_all(t, '(?s)(.*?) x([0-9]+) @ ([0-9]+(?:\.[0-9]+)?)\s*(?:[,;]|\z)', 1)),
                                       '^[\s,;]+|[\s,;]+\z', '', 'g') AS item FROM p
      UNION SELECT order_ref, regexp_replace(regexp_replace(t, item, '', 'g'), edge, '', 'g') AS rest FROM p WHERE rest <> ''),
c AS (SELECT item, count(*) AS k FROM n GROUP BY item)
SELECT a.item AS item_a, b.item AS item_b, count(*)::BIGINT AS orders, any_value(ca.k)::BIGINT AS orders_a,
       any_value(cb.k)::BIGINT AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_ref) FROM n) / any_value(ca.k) / any_value(cb.k) AS lift
FROM n a JOIN n b ON a.order_ref = b.order_ref AND a.item < b.item
JOIN c ca ON ca.item = a.item JOIN c cb ON cb.item = b.item GROUP BY a.item, b.item
"""
