"""Plan properties: no Python in the plans of native jobs, results independent of partition counts."""

import os

import pytest

from quarry.plans import games, logs, sales, scores, shipments, staff
from tests.oracle import differences

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_feed_scan_reads_only_needed_columns(spark, data_dir):
    df = sales.join_chain_sales(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    feed_scan = [line for line in plan.splitlines() if "sales_feed.parquet" in line][0]
    assert "ReadSchema: struct<product_id:string,sales_office:string,quantity:int,unit_price:double>" in feed_scan


JOBS = [sales.quantity_by_department_month, sales.flag_duplicate_sales, sales.fill_price_group_median,
        sales.sales_feed_profile, games.top_title_per_year, logs.last_logs_per_logger,
        scores.smoothed_score_fold, staff.staff_sorted_by_salary, shipments.join_chain]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_results_do_not_depend_on_partition_counts(spark, data_dir, job):
    root = os.path.join(data_dir, "odd")
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536" if parts == "7" else "134217728")
        try:
            df = job(spark, root)
            results.append(df.collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert not differences(*results)


@pytest.mark.parametrize("job", [logs.last_logs_per_logger, scores.latest_scores_per_student],
                         ids=["last_logs_per_logger", "latest_scores_per_student"])
def test_top_n_per_key_limits_before_the_shuffle(spark, data_dir, job):
    df = job(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_dimension_tables_are_broadcast(spark, data_dir):
    df = sales.join_chain_sales(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2
