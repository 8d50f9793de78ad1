"""Cases that the given tables don't hold: each small table is made up for its test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.dates import parse_mixed_date
from quarry.functions.numeric import floor_div
from quarry.operators.reshape import strict_pivot
from quarry.plans import sales, staff
from quarry.session import checkpoint_root


def write(df, root, name):
    df.write.mode("overwrite").parquet(os.path.join(str(root), f"{name}.parquet"))


def test_view_follows_the_table(spark, odd, tmp_path):
    people = spark.read.parquet(f"{odd}/staff.parquet")
    write(people.limit(50), tmp_path, "staff")
    assert staff.staff_above_average(spark, str(tmp_path), "above_average_test").count()
    people.exceptAll(people.limit(50)).write.mode("append").parquet(f"{tmp_path}/staff.parquet")
    now = spark.read.parquet(f"{tmp_path}/staff.parquet")
    mean = now.agg(F.avg("emp_salary")).first()[0]
    spark.catalog.refreshByPath(f"{tmp_path}/staff.parquet")
    assert spark.table("above_average_test").count() == now.filter(F.col("emp_salary") > mean).count()


def test_repeated_pivot_cell_fails_whatever_is_read(spark):
    df = spark.createDataFrame([("a", "N", 1), ("a", "N", 2), ("b", "S", 3)], "state string, side string, v int")
    wide = strict_pivot(df, "state", "side", "v", ["N", "S"])
    for read in (wide, wide.select("state")):
        with pytest.raises(Exception, match="repeated pivot cell"):
            read.collect()
    with pytest.raises(Exception, match="repeated pivot cell"):
        wide.count()
    assert strict_pivot(df.filter("v > 1"), "state", "side", "v", ["N", "S"]).count() == 2


def test_department_called_total_keeps_its_row(spark, odd, tmp_path):
    feed = spark.read.parquet(f"{odd}/sales_feed.parquet").limit(3).drop("department", "sale_date", "quantity")
    rows = [("Total", "1/5/2024", 7), ("Toys", "1/6/2024", 5)]
    made = spark.createDataFrame(rows, "department string, sale_date string, quantity int")
    write(feed.limit(1).crossJoin(made).select(spark.read.parquet(f"{odd}/sales_feed.parquet").columns), tmp_path, "sales_feed")
    out = [(r.department, r.Total) for r in sales.department_month_totals(spark, str(tmp_path)).collect()]
    assert out == [("Total", 7), ("Toys", 5), ("Total", 12)]


def test_named_month_needs_two_day_digits(spark):
    df = spark.createDataFrame([("2024-Mar-05",), ("2024-Mar-5",)], "d string")
    assert [r[0] for r in df.select(parse_mixed_date("d")).collect()] == [dt.date(2024, 3, 5), None]


def test_floor_division_of_large_and_negative_numbers(spark):
    pairs = [(9007199254740993, 1), (-7, 2), (7, -2), (-7, -2), (6, -3), (0, 5), (-9007199254740993, 2)]
    df = spark.createDataFrame(pairs, "a long, b long")
    assert [r[0] for r in df.select(floor_div("a", "b")).collect()] == [a // b for a, b in pairs]


def test_cleaned_sales_view_shows_the_latest_run(spark, odd, tmp_path):
    write(spark.read.parquet(f"{odd}/offices.parquet"), tmp_path, "offices")
    feed = spark.read.parquet(f"{odd}/sales_feed.parquet")
    counts = []
    for n in (200, 50):
        write(feed.orderBy("feed_file", "line_no").limit(n), tmp_path, "sales_feed")
        spark.catalog.refreshByPath(f"{tmp_path}/sales_feed.parquet")
        counts.append(sales.clean_sales_feed(spark, str(tmp_path), str(tmp_path / "out")).count())
        assert spark.table("clean_sales").count() == counts[-1]
    assert counts[0] > counts[1]


def test_chained_batches_are_all_decided(spark, odd, tmp_path):
    """Batch k clashes with batch k - 1 alone, so every second batch applies."""
    write(spark.read.parquet(f"{odd}/staff.parquet").limit(0), tmp_path, "staff")
    schema = spark.read.parquet(f"{odd}/staff_intake.parquet").schema
    rows, n = [], 80
    for k in range(n):
        for j in (0, 1):
            values = {"intake_id": 2 * k + j, "batch_id": k, "record_no": j + 1, "id": str(k + j + 1), "name": "Ann Example",
                      "department": "Marketing", "salary": "50000"}
            rows.append(tuple(values.get(f.name) for f in schema.fields))
    write(spark.createDataFrame(rows, schema), tmp_path, "staff_intake")
    out = staff.gated_staff_batch_load(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert {r.batch_id: r.applied for r in out} == {k: k % 2 == 0 for k in range(n)}


def test_cluster_without_shared_folder_is_refused():
    class Unset:
        """Stands in for a cluster session without a checkpoint folder."""
        master = "spark://host:7077"
        conf = type("Conf", (), {"get": staticmethod(lambda key, default=None: default)})
        getCheckpointDir = staticmethod(lambda: None)
    Unset.sparkContext = Unset
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(Unset)
