"""Column helpers and operators on small rows built here, odd rows included."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.dates import parse_mixed_date, week_ending_sunday
from quarry.functions.levels import normalized_level
from quarry.functions.numeric import floor_div, floor_mod, safe_divide, to_cents
from quarry.functions.text import split_first, strip_all, title_words
from quarry.operators import clean, profile, reshape, stats
from quarry.operators.ordinal import with_position
from quarry.sources import csv, layout


def test_parse_mixed_date(spark):
    cases = {"3/5/2024": dt.date(2024, 3, 5), "2024-03-05": dt.date(2024, 3, 5),
             "March 05, 2024": dt.date(2024, 3, 5), "2024-Mar-05": dt.date(2024, 3, 5),
             " 1/2/2023 ": dt.date(2023, 1, 2), "TBD": None, "": None, "2024-02-30": None,
             "13/45/2024": None, "00/00/0000": None, "n/a": None, "3/5/2024x": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", parse_mixed_date("s").alias("d")).collect()}
    assert got == cases


def test_week_ending_sunday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, d),) for d in range(1, 15)], "d date")
    got = [r[0] for r in df.select(week_ending_sunday(F.col("d"))).collect()]
    assert got == [dt.date(2024, 1, 7)] * 7 + [dt.date(2024, 1, 14)] * 7


def test_text_helpers(spark):
    # made-up names for the test
    rows = [("  slo-mo o'neil\t",), (" ÉCOLE été ",), ("single",), (None,)]
    df = spark.createDataFrame(rows, "s string").withColumn("t", strip_all("s"))
    first, rest = split_first(F.col("t"))
    got = df.select("t", title_words("t").alias("title"), first.alias("f"), rest.alias("r")).collect()
    assert [tuple(r) for r in got] == [("slo-mo o'neil", "Slo-Mo O'Neil", "slo-mo", "o'neil"),
                                       ("ÉCOLE été", "École Été", "ÉCOLE", "été"),
                                       ("single", "Single", "single", None), (None, None, None, None)]


def test_numeric_helpers(spark):
    df = spark.createDataFrame([(7, 3), (-7, 3), (7, -3), (-7, -3), (5, 0)], "a int, b int")
    got = df.select(floor_mod("a", "b").alias("m"), floor_div("a", "b").alias("d"),
                    safe_divide("a", "b").alias("q")).filter(F.col("b") != 0).collect()
    assert [(r["m"], r["d"]) for r in got] == [(7 % 3, 7 // 3), (-7 % 3, -7 // 3), (7 % -3, 7 // -3),
                                               (-7 % -3, -7 // -3)]
    assert df.filter(F.col("b") == 0).select(safe_divide("a", "b")).first()[0] is None
    assert spark.range(1).select(to_cents(F.lit(2.675))).first()[0] == __import__("decimal").Decimal("2.68")


def test_normalized_level(spark):
    vals = ["DEBUG", " info", "Warn", "warning ", "FATAL", "error", "ERR", "TRACE", None, "Critical"]
    df = spark.createDataFrame([(v,) for v in vals], "l string")
    got = [r[0] for r in df.select(normalized_level("l")).collect()]
    assert got == ["DEBUG", "INFO", "WARNING", "WARNING", "CRITICAL", "ERROR", "UNKNOWN", "UNKNOWN", "UNKNOWN",
                   "CRITICAL"]


def test_histogram_edges(spark):
    import numpy as np
    vals = [1.0, 1.0, 2.5, 3.0, 4.0, 10.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = stats.histogram(df, "x", 3).orderBy("bin").collect()
    counts, edges = np.histogram([v for v in vals if v is not None], bins=3)
    assert [r["count"] for r in got] == counts.tolist()
    assert [r["lower"] for r in got] == pytest.approx(edges[:-1].tolist())
    same = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    one = stats.histogram(same, "x", 2).orderBy("bin").collect()
    assert [(r["lower"], r["upper"], r["count"]) for r in one] == [(4.5, 5.0, 0), (5.0, 5.5, 2)]
    assert stats.histogram(spark.createDataFrame([(None,)], "x double"), "x", 4).count() == 0


def test_linear_trend_matches_polyfit(spark):
    import numpy as np
    xs = [1.0, 2.0, 3.0, 4.0, 5.0, None, 6.0]
    ys = [2.0, 4.1, 5.9, 8.2, 9.9, 3.0, None]
    df = spark.createDataFrame(list(zip(xs, ys)), "x double, y double")
    rows = stats.linear_trend(df, "x", "y", 5).orderBy("point").collect()
    pairs = [(x, y) for x, y in zip(xs, ys) if x is not None and y is not None]
    slope, intercept = np.polyfit([p[0] for p in pairs], [p[1] for p in pairs], 1)
    assert rows[0]["slope"] == pytest.approx(slope) and rows[0]["intercept"] == pytest.approx(intercept)
    assert [r["x"] for r in rows] == pytest.approx([1.0, 2.0, 3.0, 4.0, 5.0])
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert stats.linear_trend(flat, "x", "y").count() == 0


def test_with_position_is_dense_and_ordered(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") * 7919 % 1000).alias("k"))
    got = with_position(df, [F.col("k").desc()], "pos", partitions=5).orderBy("pos").collect()
    assert [r["pos"] for r in got] == list(range(1, 1001))
    assert [r["k"] for r in got] == sorted(range(1000), reverse=True)


def test_flag_repeats(spark):
    rows = [(1, "a"), (1, "a"), (1, "a"), (2, "a"), (3, None), (3, None), (4, "b")]
    df = spark.createDataFrame(rows, "k int, v string")
    got = clean.flag_repeats(df, ["v"], "rep", "shared").collect()
    assert len(got) == len(rows)
    assert sum(r["rep"] for r in got) == 3
    shared = {(r["k"], r["v"]): r["shared"] for r in got}
    assert shared[(4, "b")] is False and shared[(3, None)] is True and shared[(2, "a")] is True


def test_strict_pivot_fails_on_repeated_cell(spark):
    ok = spark.createDataFrame([("s", "North", "x"), ("s", "West", None)], "state string, d string, m string")
    assert reshape.strict_pivot(ok, "state", "d", "m", ["North", "West"]).collect()[0]["North"] == "x"
    bad = ok.union(spark.createDataFrame([("s", "North", "y")], ok.schema))
    with pytest.raises(Exception):
        reshape.strict_pivot(bad, "state", "d", "m", ["North", "West"]).collect()


def test_tables_equal(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "a int, b string")
    b = spark.createDataFrame([(2, None), (1, "x"), (1, "x")], "a int, b string")
    c = spark.createDataFrame([(2, None), (1, "x")], "a int, b string")
    assert spark.range(1).select(reshape.tables_equal(a, b)).first()[0] is True
    assert spark.range(1).select(reshape.tables_equal(a, c)).first()[0] is False


def test_describe_text_ties_and_empty_column(spark):
    # made-up values for the test
    df = spark.createDataFrame([("b", None), ("a", None), ("b", None), ("a", None), ("c", None)],
                               "s string, e string")
    got = {r["column_name"]: r for r in profile.describe_text(df, ["s", "e"]).collect()}
    assert (got["s"]["count"], got["s"]["unique"], got["s"]["top"], got["s"]["freq"]) == (5, 3, "a", 2)
    assert (got["e"]["count"], got["e"]["unique"], got["e"]["top"], got["e"]["freq"]) == (0, 0, None, None)


def test_column_profile_on_odd_text(spark):
    # made-up cells for the test: currency, separators, blanks, inf and junk
    rows = [("$1,200.50", " x "), ("-3", ""), ("  ", "y"), (None, "y"), ("inf", None), ("1e3", "z")]
    df = spark.createDataFrame(rows, "n string, t string")
    got = {r["column_name"]: r for r in profile.column_profile(df).collect()}
    n, t = got["n"], got["t"]
    assert (n["total"], n["non_null"], n["null_count"], n["distinct"], n["type"]) == (6, 4, 2, 4, "numeric")
    assert n["min"] == -3.0 and n["max"] == float("inf")
    assert (t["non_null"], t["distinct"], t["type"], t["min"]) == (4, 3, "text", None)
    assert t["null_pct"] == pytest.approx(33.3)


def test_csv_round_trip_keeps_blanks_empty_and_null(spark, tmp_path):
    # made-up cells for the test: empty text, NULL, padding, quotes, separators, line breaks, non-ASCII
    rows = [("", None, " pad ", 'q"uo,te\nline', 1, dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
            ("x", "", "\t", "日本", None, None)]
    schema = "a string, b string, c string, d string, n int, t timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    csv.write_csv(df, str(tmp_path / "c"))
    back = csv.read_csv(spark, str(tmp_path / "c"), schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_row_in_file_across_splits(spark, tmp_path):
    path = str(tmp_path / "rows")
    data = spark.range(0, 20000, numPartitions=1).select(F.col("id").cast("int").alias("i"),
                                                         F.lit("padding" * 5).alias("p"))
    csv.write_csv(data.coalesce(1), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        back = csv.read_csv(spark, path, "i int, p string", multiline=False)
        assert back.rdd.getNumPartitions() > 1
        got = csv.with_row_in_file(back).select("i", "row_in_file").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert all(r["row_in_file"] == r["i"] + 1 for r in got) and len(got) == 20000


def test_clustered_layout_laws(spark, tmp_path, data_dir):
    feed = spark.read.parquet(os.path.join(data_dir, "odd", "sales_feed.parquet"))
    path = str(tmp_path / "clustered")
    layout.write_clustered(feed, path, "product_id", files=6)
    back = spark.read.parquet(path).select("product_id", F.input_file_name().alias("f"))
    ranges = back.groupBy("f").agg(F.min("product_id").alias("lo"), F.max("product_id").alias("hi")).orderBy(
        "lo").collect()
    for a, b in zip(ranges, ranges[1:]):
        assert a["hi"] < b["lo"]
    assert back.count() == feed.count()


def test_read_csv_typed_parses_unpadded_dates(spark, tmp_path):
    path = tmp_path / "sales.csv"
    # made-up export rows for the test
    path.write_text("product_id,sale_date,quantity\nPRD-1,1/5/2024,3\nPRD-2,12/31/2023,\n")
    df = csv.read_csv_typed(spark, str(path), "product_id STRING, sale_date DATE, quantity INT",
                            columns=["sale_date", "quantity"])
    assert [tuple(r) for r in df.collect()] == [(dt.date(2024, 1, 5), 3), (dt.date(2023, 12, 31), None)]


def test_exact_quantile_matches_numpy(spark):
    import numpy as np
    vals = [5.0, 1.0, 1.0, 3.0, 9.0, 9.0, 9.0, 2.5, None, 7.0, 4.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(3)
    present = [v for v in vals if v is not None]
    for q in (0.0, 0.25, 0.5, 0.95, 1.0):
        got = spark.range(1).select(clean.quantile_of(df, "x", q)).first()[0]
        assert got == pytest.approx(float(np.quantile(present, q)))
    empty = spark.createDataFrame([(None,)], "x double")
    assert spark.range(1).select(clean.quantile_of(empty, "x", 0.5)).first()[0] is None


def test_running_total(spark):
    from quarry.operators.ordinal import with_running_total
    df = spark.range(0, 500, numPartitions=6).select(F.col("id").alias("k"), (F.col("id") % 7).alias("w"))
    got = with_running_total(df, [F.col("k")], "w", "cum", partitions=4).orderBy("k").collect()
    acc = 0
    for r in got:
        acc += r["w"]
        assert r["cum"] == acc


def test_grouped_exact_quantiles_match_pandas(spark):
    import pandas as pd

    from quarry.operators.quantiles import exact_quantiles
    rows = [("a", 1.0), ("a", 5.0), ("a", 5.0), ("a", None), ("b", 2.0), ("c", 7.0), ("c", 1.0), ("c", 3.0),
            ("c", 3.0), ("c", 10.0)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(3)
    got = {r["g"]: (r["p25"], r["p50"], r["p95"]) for r in
           exact_quantiles(df, ["g"], "x", [0.25, 0.5, 0.95], ["p25", "p50", "p95"]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "x"]).dropna()
    for g, part in pdf.groupby("g"):
        want = [part["x"].quantile(q) for q in (0.25, 0.5, 0.95)]
        assert got[g] == pytest.approx(want)


def test_cli_lists_and_runs_jobs(spark, small, capsys):
    from quarry import cli
    registry = cli.jobs()
    assert {"department_month_totals", "staff_patch_by_key", "route_logs", "join_chain"} <= set(registry)
    df = registry["grade_distribution"](spark, small)
    assert [r["grade"] for r in df.orderBy("grade").collect()] == ["A", "B", "C", "D", "F"]


def test_read_key_pushes_the_filter(spark, tmp_path, data_dir):
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.001", "sales_feed.parquet"))
    path = str(tmp_path / "clustered")
    layout.write_clustered(feed, path, "product_id", files=4)
    df = layout.read_key(spark, path, "product_id", "PRD-00017")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(product_id), EqualTo(product_id,PRD-00017)]" in plan
    assert df.count() == feed.filter("product_id = 'PRD-00017'").count()
