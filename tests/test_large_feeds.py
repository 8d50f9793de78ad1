"""Jobs over the sales feed keep tasks, shuffles and state small when the feed is large."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import files, restatement, sale_versions, sales
from quarry.sources import csv, layout


@pytest.fixture
def no_estimates(spark):
    """Joins are broadcast only where a job asks for it."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_resent_lines_are_matched_without_shuffling_the_feed(spark, small, no_estimates):
    assert "SortMergeJoin" not in plan(sales.resend_reconciliation(spark, small))


def test_latest_lines_are_found_without_joining_the_feed_by_a_shuffle(spark, small, no_estimates):
    assert "SortMergeJoin" not in plan(sale_versions.sales_feed_latest_lines(spark, small))


def test_latest_lines_with_some_columns(spark, odd):
    some = ["product_id", "sale_date", "unit_price"]
    got = sale_versions.sales_feed_latest_lines(spark, odd, columns=some)
    want = sale_versions.sales_feed_latest_lines(spark, odd).select(got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_restatement_stores_only_what_it_needs(spark, small, monkeypatch):
    stored = {}

    def store(df, name):
        stored[name] = df.columns
        return df
    monkeypatch.setattr(restatement, "store_table", store)
    restatement.sales_restatement(spark, small)
    assert not {"item_name", "state", "sales_office", "department"} & set(stored["sale-lines"])


def test_csv_files_stay_small_however_much_a_task_writes(spark, tmp_path):
    path = str(tmp_path / "rows")
    csv.write_csv(spark.range(0, 450_000, numPartitions=1), path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 3
    assert csv.read_csv(spark, path, "id long").count() == 450_000


def test_one_csv_file_for_each_key(spark, tmp_path):
    # made-up cells for the test: quotes, separators, line breaks, empty text and NULL, also as keys
    rows = [(k, n, text) for k in ("a/b.csv", "", None, 'q"=,') for n, text in enumerate(('x"y', "", None, "one\ntwo,", " é "))]
    df = spark.createDataFrame(rows, "k string, n int, v string")
    path = str(tmp_path / "files")
    csv.write_csv_by_key(df, path, "k", ["n"])
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 4
    back = csv.with_row_in_file(csv.read_csv(spark, path, df.schema), last=4)
    assert sorted(map(str, back.collect())) == sorted(
        str(r) for r in df.withColumn("row_in_file", F.col("n") + 1).filter("n < 4").collect())


def test_row_window_reads_the_files_once(spark, small):
    assert plan(files.csv_row_window(spark, small)).count("FileScan csv") == 1


def test_clustered_layout_gives_a_large_key_its_own_file(spark, tmp_path):
    key = F.when(F.col("id") % 10 < 4, F.lit("k050")).when(F.col("id") % 100 == 9, F.lit(None)).otherwise(
        F.format_string("k%03d", F.col("id") % 101))
    df = spark.range(5000).select(key.alias("k"), "id")
    path = str(tmp_path / "clustered")
    layout.write_clustered(df, path, "k", most=500)
    back = spark.read.parquet(path)
    assert back.exceptAll(df).count() == 0 and back.count() == 5000
    ranges = back.groupBy(F.input_file_name().alias("f")).agg(
        F.min(F.coalesce("k", F.lit(""))).alias("lo"), F.max(F.coalesce("k", F.lit(""))).alias("hi"),
        F.count(F.lit(1)).alias("n")).orderBy("lo").collect()
    assert all(a["hi"] < b["lo"] for a, b in zip(ranges, ranges[1:]))
    assert [r["n"] > 2000 for r in ranges if r["lo"] <= "k050" <= r["hi"]] == [True]
    assert all(r["n"] <= 1000 for r in ranges if r["lo"] != "k050")
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            keys = [r[0] or "" for r in spark.read.parquet(f"{path}/{name}").coalesce(1).select("k").collect()]
            assert keys == sorted(keys)
