"""Order-line jobs over the shipment star schema (lineitem, part, orders, customer, nation, region).

These run the same calendar totals and foreign-key join chains as the retail
jobs on the largest fact table: line items are joined to small dimensions
(broadcast when their measured size allows) and aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table


def date_period_totals(spark: SparkSession, root: str) -> DataFrame:
    """Quantity shipped per part type and ship month (yyyy-MM); only months with shipments."""
    li = read_table(spark, root, "lineitem").select("l_partkey", "l_quantity", "l_shipdate")
    part = read_table(spark, root, "part").select(F.col("p_partkey").alias("l_partkey"), "p_type")
    return (li.join(part, "l_partkey")
            .groupBy("p_type", F.date_format("l_shipdate", "yyyy-MM").alias("month"))
            .agg(F.sum("l_quantity").alias("quantity")))


DATE_PERIOD_TOTALS_SQL = """
SELECT p_type, strftime(l_shipdate, '%Y-%m') AS month, sum(l_quantity) AS quantity
FROM lineitem JOIN part ON l_partkey = p_partkey GROUP BY ALL
"""


def join_chain(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue per customer region and order year along lineitem -> orders -> customer -> nation -> region."""
    li = read_table(spark, root, "lineitem").select(
        F.col("l_orderkey").alias("o_orderkey"),
        (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"))
    orders = read_table(spark, root, "orders").select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("year"))
    customer = read_table(spark, root, "customer").select(F.col("c_custkey").alias("o_custkey"), "c_nationkey")
    nation = read_table(spark, root, "nation").select(F.col("n_nationkey").alias("c_nationkey"), "n_regionkey")
    region = read_table(spark, root, "region").select(F.col("r_regionkey").alias("n_regionkey"), "r_name")
    joined = li.join(orders, "o_orderkey").join(customer, "o_custkey").join(nation, "c_nationkey").join(
        region, "n_regionkey")
    return joined.groupBy("r_name", "year").agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"))


JOIN_CHAIN_SQL = """
SELECT r_name, year(o_orderdate)::INT AS year, count(*)::BIGINT AS lines,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
GROUP BY ALL
"""
