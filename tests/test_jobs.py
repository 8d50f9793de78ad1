"""Jobs without a reference query, checked against brute-force pandas versions of their rules."""

import json
import math
import os
import re

import pandas as pd
import pytest

from quarry.plans import files, games, orders, sales, scores, staff


def pdf(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_department_month_totals(spark, root):
    got = sales.department_month_totals(spark, root).toPandas().set_index("department")
    cells = sales.quantity_by_department_month(spark, root).toPandas()
    wide = cells.pivot_table(index="department", columns="month", values="quantity", aggfunc="sum",
                             fill_value=0, margins=True, margins_name="Total")
    wide.columns = ["m" + c.replace("-", "_") if c != "Total" else c for c in wide.columns]
    assert list(got.columns) == list(wide.columns)
    assert got.index[-1] == "Total"
    assert got.sort_index().astype("int64").equals(wide.sort_index().astype("int64"))


def test_pivot_roundtrip_check(spark, root):
    row = sales.pivot_roundtrip_check(spark, root).collect()
    cells = sales.quantity_by_department_month(spark, root).toPandas()
    assert len(row) == 1 and row[0]["equal"] is True
    assert row[0]["cells"] == cells["department"].nunique() * cells["month"].nunique()


def test_sample_sales_is_exact_and_repeatable(spark, root):
    feed = pdf(root, "sales_feed").drop_duplicates(["feed_file", "line_no"])
    a = sales.sample_sales(spark, root, n=500, seed=3).toPandas()
    b = sales.sample_sales(spark, root, n=500, seed=3).toPandas()
    c = sales.sample_sales(spark, root, n=500, seed=4).toPandas()
    assert len(a) == min(500, len(feed))
    assert not a.duplicated(["feed_file", "line_no"]).any()
    key = ["feed_file", "line_no"]
    assert set(map(tuple, a[key].values)) == set(map(tuple, b[key].values))
    assert set(map(tuple, a[key].values)) != set(map(tuple, c[key].values))
    merged = a.merge(feed, on=key, suffixes=("", "_src"))
    assert len(merged) == len(a)
    for col in ["product_id", "sale_date", "quantity", "unit_price"]:
        same = (merged[col] == merged[col + "_src"]) | (merged[col].isna() & merged[col + "_src"].isna())
        assert same.all()
    whole = sales.sample_sales(spark, root, n=10 ** 9).count()
    assert whole == len(feed)


def test_approx_price_percentiles_rank_error(spark, root):
    got = sales.approx_price_percentiles(spark, root).toPandas().set_index("product_id")
    feed = pdf(root, "sales_feed").dropna(subset=["unit_price"])
    groups = feed.groupby("product_id")["unit_price"]
    assert set(got.index) == set(groups.groups)
    for pid, values in groups:
        v = values.to_numpy()
        n = len(v)
        assert got.loc[pid, "prices"] == n
        for q, col in [(0.5, "p50"), (0.95, "p95")]:
            x = got.loc[pid, col]
            assert x in set(v)
            r = q * n
            assert (v < x).sum() <= r + 0.01 * n + 1e-9
            assert (v <= x).sum() >= r - 0.01 * n - 1e-9


def _title(s):
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[:1].upper() + m.group(0)[1:].lower(), s)


def test_text_standardize(spark, root):
    got = sales.text_standardize(spark, root).toPandas().set_index("item_name")
    names = pdf(root, "sales_feed")["item_name"].dropna().unique()
    assert set(got.index) == set(names)
    for name in names:
        t = name.strip()
        row = got.loc[name]
        assert row["trimmed"] == t
        assert row["title"] == _title(t)
        assert row["upper"] == t.upper()
        assert row["name_length"] == len(t)
        assert row["prefix3"] == t[:3]
        first, _, rest = t.partition(" ")
        assert row["first_word"] == first
        assert (row["rest"] if row["rest"] is not None else None) == (rest if " " in t else None)
        assert row["replaced"] == t.replace("&", "and")


NUMBER = re.compile(r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|inf|infinity|nan)\s*$", re.I)


def test_sales_feed_profile(spark, root):
    got = sales.sales_feed_profile(spark, root).toPandas().set_index("column_name")
    text = spark.read.parquet(os.path.join(root, "sales_feed.parquet"))
    text = text.select(*[text[c].cast("string").alias(c) for c in text.columns]).toPandas()
    assert list(got.sort_values("position").index) == list(text.columns)
    for col in text.columns:
        vals = text[col].tolist()
        present = [v for v in vals if v is not None and v.strip() != ""]
        row = got.loc[col]
        assert row["total"] == len(vals)
        assert row["non_null"] == len(present)
        assert row["null_count"] == len(vals) - len(present)
        assert row["null_pct"] == pytest.approx(round(100 * (len(vals) - len(present)) / len(vals), 1))
        assert row["distinct"] == len(set(present))
        cleaned = [v.replace(",", "").replace("$", "") for v in present]
        numeric = bool(present) and all(NUMBER.match(v) for v in cleaned)
        assert row["type"] == ("numeric" if numeric else "text")
        if numeric:
            nums = [float(v) for v in cleaned]
            assert row["min"] == pytest.approx(min(nums))
            assert row["max"] == pytest.approx(max(nums))
            assert row["mean"] == pytest.approx(round(sum(nums) / len(nums), 2), abs=0.006)
        else:
            assert row["min"] is None or math.isnan(row["min"])


def _chart(root):
    g = pdf(root, "game_titles")
    return g.dropna(subset=["title", "genre", "platform"])


def test_genre_platform_pivot(spark, root):
    got = games.genre_platform_pivot(spark, root).toPandas().set_index("genre")
    want = _chart(root).pivot_table(index="genre", columns="platform", values="global_sales", aggfunc="sum",
                                    fill_value=0.0)
    want.columns = [re.sub(r"[^A-Za-z0-9_]", "_", c) for c in want.columns]
    assert list(got.columns) == list(want.columns)
    pd.testing.assert_frame_equal(got.sort_index(), want.sort_index(), check_names=False, atol=1e-9)


def test_region_genre_matrix(spark, root):
    got = games.region_genre_matrix(spark, root).toPandas().set_index("region")
    chart = _chart(root)
    sums = chart.groupby("genre")[["na_sales", "eu_sales", "jp_sales", "other_sales"]].sum()
    sums.columns = ["North America", "Europe", "Japan", "Other"]
    want = sums.T
    want.columns = [re.sub(r"[^A-Za-z0-9_]", "_", c) for c in want.columns]
    assert list(got.columns) == list(want.columns)
    pd.testing.assert_frame_equal(got.sort_index(), want.sort_index(), check_names=False, atol=1e-9)


def test_serialize_staff_json(spark, root):
    got = {r["emp_id"]: json.loads(r["json"]) for r in staff.serialize_staff_json(spark, root).collect()}
    s = pdf(root, "staff")
    assert len(got) == len(s)
    for _, r in s.iterrows():
        doc = got[r["emp_id"]]
        assert set(doc) == {"emp_id", "emp_name", "emp_title", "emp_salary"}
        assert doc["emp_name"] == r["emp_name"] and doc["emp_title"] == r["emp_title"]
        if r["emp_salary"] is None or (isinstance(r["emp_salary"], float) and math.isnan(r["emp_salary"])):
            assert doc["emp_salary"] is None
        else:
            assert float(doc["emp_salary"]) == pytest.approx(float(r["emp_salary"]))


def test_staff_table_setup(spark, small):
    got = [tuple(r) for r in staff.staff_table_setup(spark, small).collect()]
    assert got == [(1, "emp_id", "bigint"), (2, "emp_name", "varchar(200)"), (3, "emp_title", "varchar(100)"),
                   (4, "emp_salary", "decimal(18,2)"), (5, "department", "string")]


def test_json_keyed_export(spark, root):
    docs = {r["orient"]: json.loads(r["document"]) for r in files.json_keyed_export(spark, root).collect()}
    o = pdf(root, "offices")
    assert set(docs) == {"index", "columns"}
    for _, r in o.iterrows():
        opened = None if pd.isna(r["opened"]) else str(r["opened"])[:10]
        manager = None if pd.isna(r["region_manager"]) else r["region_manager"]
        assert docs["index"][r["office_name"]] == {"state": r["state"], "region_manager": manager, "opened": opened}
        assert docs["columns"]["state"][r["office_name"]] == r["state"]
        assert docs["columns"]["region_manager"][r["office_name"]] == manager
        assert docs["columns"]["opened"][r["office_name"]] == opened


def test_normalize_orders_entities_is_lossless(spark, root):
    rows = {r["entity"]: r for r in orders.normalize_orders_entities(spark, root).collect()}
    assert rows["rejoined"]["lossless"] is True
    raw = pdf(root, "raw_orders")
    assert rows["orders"]["rows"] == raw["order_ref"].nunique()
    assert rows["customers"]["rows"] == raw["cust_pass"].nunique()


def test_smoothed_score_fold(spark, root):
    got = scores.smoothed_score_fold(spark, root).toPandas().set_index("student_id")
    s = pdf(root, "score_sheets")
    assert set(got.index) == set(s["student_id"])
    for sid, g in s.groupby("student_id"):
        g = g.dropna(subset=["score"]).sort_values(["submitted_at", "course", "term", "score"], kind="mergesort")
        xs = g["score"].astype(float).tolist()
        assert got.loc[sid, "scores"] == len(xs)
        if not xs:
            assert got.loc[sid, "smoothed"] is None or math.isnan(got.loc[sid, "smoothed"])
            continue
        acc = xs[0]
        for x in xs[1:]:
            acc = 0.5 * acc + 0.5 * x
        assert got.loc[sid, "smoothed"] == pytest.approx(acc)


def test_smoothed_score_fold_with_user_step_matches_closed_form(spark, small):
    native = scores.smoothed_score_fold(spark, small, alpha=0.3).toPandas().set_index("student_id").sort_index()
    user = scores.smoothed_score_fold(spark, small, step=lambda acc, x: 0.7 * acc + 0.3 * x).toPandas()
    user = user.set_index("student_id").sort_index()
    assert (native["scores"] == user["scores"]).all()
    pd.testing.assert_series_equal(native["smoothed"], user["smoothed"], check_names=False, atol=1e-9)
