"""Jobs on tables where one key holds more than a third of all rows.

The skewed tables are derived with Spark from the odd tables: the rows of one
product, one logger and one employee are repeated under new line numbers,
times and request ids until that key dominates. Results must still equal the
reference SQL over the same derived files.
"""

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import logs, sales, staff
from tests.oracle import compare, duck


@pytest.fixture(scope="module")
def hot_root(spark, data_dir, tmp_path_factory):
    src = os.path.join(data_dir, "odd")
    out = str(tmp_path_factory.mktemp("hot"))
    feed = spark.read.parquet(os.path.join(src, "sales_feed.parquet"))
    hot = feed.filter(F.col("product_id") == "PRD-00017")
    def copies(df, n):
        return df.select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_copy"))

    grown = copies(hot, 39).select(
        *[(F.col("line_no") + F.col("_copy") * 100000).cast("int").alias("line_no") if c == "line_no" else F.col(c)
          for c in feed.columns])
    feed.unionByName(grown).write.parquet(os.path.join(out, "sales_feed.parquet"))
    app = spark.read.parquet(os.path.join(src, "app_logs.parquet"))
    top_logger = app.groupBy("logger").count().orderBy(F.desc("count"), "logger").first()["logger"]
    more = copies(app.filter(F.col("logger") == top_logger), 8).select(
        *[(F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("_copy"))).alias("ts") if c == "ts"
          else F.col(c) for c in app.columns])
    app.unionByName(more).write.parquet(os.path.join(out, "app_logs.parquet"))
    reqs = spark.read.parquet(os.path.join(src, "staff_requests.parquet"))
    target = spark.read.parquet(os.path.join(src, "staff.parquet")).orderBy("emp_id").first()["emp_id"]
    patches = copies(reqs.filter(F.col("method") == "PATCH"), 39).select(
        *[(F.col("request_id") + F.col("_copy") * 10_000_000).alias("request_id") if c == "request_id"
          else F.lit(target).cast("long").alias("emp_id") if c == "emp_id" else F.col(c) for c in reqs.columns])
    reqs.unionByName(patches).write.parquet(os.path.join(out, "staff_requests.parquet"))
    for name in ("products", "offices", "staff"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_hot_keys_dominate(spark, hot_root):
    feed = spark.read.parquet(os.path.join(hot_root, "sales_feed.parquet"))
    share = feed.filter(F.col("product_id") == "PRD-00017").count() / feed.count()
    assert share > 1 / 3


CASES = [
    (sales.fill_price_group_median, sales.FILL_PRICE_GROUP_MEDIAN_SQL),
    (sales.flag_duplicate_sales, sales.FLAG_DUPLICATE_SALES_SQL),
    (sales.top_products_by_revenue, sales.TOP_PRODUCTS_BY_REVENUE_SQL),
    (sales.join_chain_sales, sales.JOIN_CHAIN_SALES_SQL),
    (sales.clean_sales_feed, sales.CLEAN_SALES_FEED_SQL),
    (sales.price_vs_product_median, sales.PRICE_VS_PRODUCT_MEDIAN_SQL),
    (logs.last_logs_per_logger, logs.LAST_LOGS_PER_LOGGER_SQL),
    (logs.logs_until_first_error, logs.LOGS_UNTIL_FIRST_ERROR_SQL),
    (staff.staff_patch_by_key, staff.STAFF_PATCH_BY_KEY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hot_key_results(spark, hot_root, job, sql):
    ok, msg = compare(job(spark, hot_root), duck(hot_root), sql)
    assert ok, msg
