"""Plans and search documents for the catalogue, from sales that count once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_mixed_date
from quarry.functions.logic import truthy
from quarry.plans.sale_versions import SALES_FEED_LATEST_LINES_SQL, sales_feed_latest_lines
from quarry.plans.sales import SALE_DAY_SQL
from quarry.session import output_path, store_table
from quarry.sources.tables import read_table
from quarry.sources.text import write_lines

# Planned share of each quarter's revenue.
PLAN = [("Electronics", 0.30), ("Grocery", 0.15), ("Clothing", 0.15), ("Gift Cards", 0.05)]


def department_plan_check(spark: SparkSession, root: str, plan: Sequence[tuple[str, float]] = PLAN) -> DataFrame:
    """Share of quarterly revenue per planned department beside its plan, for every quarter with sales.

    A department is that of the product in the catalogue. Sales of others count in the quarter's total only.
    """
    day = parse_mixed_date("sale_date")
    quarter = F.concat(F.year(day).cast("string"), F.lit("-Q"), F.quarter(day).cast("string"))
    departments = read_table(spark, root, "products").select("product_id", "department")
    sales = sales_feed_latest_lines(spark, root).select(
        "product_id", quarter.alias("quarter"), (F.col("quantity") * F.col("unit_price")).alias("amount"))
    revenue = store_table(sales.filter("quarter IS NOT NULL").join(departments, "product_id", "left").groupBy(
        "quarter", "department").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue")), "quarter-revenue")
    rows = F.array(*[F.struct(F.lit(d).alias("department"), F.lit(float(p)).alias("planned")) for d, p in plan])
    planned = revenue.groupBy("quarter").agg(F.sum("revenue").alias("total")).select("quarter", "total", F.inline(rows))
    share = F.try_divide("revenue", "total")
    return revenue.join(planned, ["quarter", "department"], "right").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0.0))).select(
        "quarter", "department", "planned", "revenue", share.alias("share"), (share - F.col("planned")).alias("gap"))


DEPARTMENT_PLAN_CHECK_SQL = f"""
WITH s AS (SELECT year(day) || '-Q' || quarter(day) AS quarter, p.department, quantity * unit_price AS amount
           FROM (SELECT *, {SALE_DAY_SQL} AS day FROM ({SALES_FEED_LATEST_LINES_SQL})) f LEFT JOIN products p USING (product_id)
           WHERE day IS NOT NULL),
plan(department, planned) AS (VALUES ('Electronics', 0.3::DOUBLE), ('Grocery', 0.15), ('Clothing', 0.15), ('Gift Cards', 0.05)),
r AS (SELECT q.quarter, plan.department, planned,
             coalesce(sum(amount) FILTER (s.department = plan.department), 0)::DOUBLE AS revenue, coalesce(sum(amount), 0) AS total
      FROM (SELECT DISTINCT quarter FROM s) q CROSS JOIN plan JOIN s USING (quarter) GROUP BY ALL)
SELECT quarter, department, planned, revenue, revenue / nullif(total, 0) AS share, revenue / nullif(total, 0) - planned AS gap FROM r
"""


def product_documents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One JSON document per product with its sales, last sale and offices; fields that hold nothing are left out.

    The documents are written one per line as ``out_dir/product-documents``.
    Offices are made distinct before they are gathered, so a best seller's list
    is as long as its number of offices.
    """
    sales = store_table(sales_feed_latest_lines(spark, root).groupBy("product_id", "sales_office").agg(
        F.count(F.lit(1)).alias("sales"), F.max(parse_mixed_date("sale_date")).alias("last_sold")), "office-sales")
    facts = sales.groupBy("product_id").agg(
        F.sum("sales").alias("sales"), F.max("last_sold").cast("string").alias("last_sold"),
        F.array_sort(F.collect_list("sales_office")).alias("offices"))
    products = read_table(spark, root, "products").withColumn("launched", F.col("launched").cast("string"))
    full = products.join(facts, "product_id", "left")
    fields = F.struct(*[F.when(truthy(full, c), F.col(c)).alias(c) for c in full.columns])
    documents = store_table(full.select("product_id", F.to_json(fields).alias("document")), "documents")
    write_lines(documents.select("document"), output_path(spark, out_dir, "product-documents"))
    return documents
