"""Array, map and predicate helpers against the Python behaviour they mirror."""

import itertools

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.functions import arrays as A
from quarry.functions.logic import arange, linspace, lookup_label, truthy
from quarry.operators.udf import fold_groups, keep_rows, map_rows


@pytest.fixture
def lists(spark):
    data = [[3, 1, 2, 1], [], [5], [4, None, 4, 7, 8, 9]]
    return data, spark.createDataFrame([(i, x) for i, x in enumerate(data)], "i int, xs array<int>")


def _col(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_indexing_and_slicing(lists):
    data, df = lists
    assert _col(df, A.py_get("xs", -1)) == [x[-1] if x else None for x in data]
    assert _col(df, A.py_get("xs", 1)) == [x[1] if len(x) > 1 else None for x in data]
    assert _col(df, A.py_slice("xs", 1, 5, 2)) == [x[1:5:2] for x in data]


def test_edits(lists):
    data, df = lists

    def removed(x):
        y = list(x)
        if 1 in y:
            y.remove(1)
        return y

    assert _col(df, A.remove_first("xs", 1)) == [removed(x) for x in data]
    assert _col(df, A.pop("xs", -1)) == [x[:-1] for x in data]
    assert _col(df, A.rotate("xs", 1)) == [(x[-1:] + x[:-1]) if x else [] for x in data]
    assert _col(df, A.rotate("xs", -1)) == [(x[1:] + x[:1]) if x else [] for x in data]
    assert _col(df, A.extend_left("xs", F.array(F.lit(8), F.lit(9)))) == [[9, 8] + x for x in data]


def test_zips_and_folds(lists):
    data, df = lists
    other = F.array(F.lit(10), F.lit(20))
    got = [[(p["xs"], p["col2"]) if "col2" in p else tuple(p) for p in v] for v in _col(df, A.zip_shortest("xs", other))]
    assert [[tuple(p) for p in v] for v in got] == [list(zip(x, [10, 20])) for x in data]
    longest = [[(p["left"], p["right"]) for p in v] for v in _col(df, A.zip_longest("xs", other, -1))]
    assert longest == [list(itertools.zip_longest(x, [10, 20], fillvalue=-1)) for x in data]
    assert _col(df, A.fold_sum("xs")) == [float(sum(v for v in x if v is not None)) for x in data]


def test_reshape_and_stats(spark):
    df = spark.createDataFrame([(0, list(range(12)))], "i int, xs array<int>")
    assert _col(df, A.reshape_rows("xs", 4))[0] == [list(range(0, 4)), list(range(4, 8)), list(range(8, 12))]
    assert _col(df, A.reshape_rows("xs", 5))[0] is None
    assert _col(df, A.split_equal("xs", 3))[0] == [list(range(0, 4)), list(range(4, 8)), list(range(8, 12))]
    s = _col(df, A.row_stats("xs"))[0]
    assert (s["size"], s["sum"], s["mean"], s["min"], s["max"]) == (12, 66.0, 5.5, 0.0, 11.0)
    assert _col(df, A.full(3, 0))[0] == [0, 0, 0]
    txt = spark.createDataFrame([(0, "1, 2.5,x")], "i int, s string")
    assert _col(txt, A.from_text("s"))[0] == [1.0, 2.5, None]


def test_maps(spark):
    df = spark.createDataFrame([(0, {"a": "1", "b": None})], "i int, m map<string,string>")
    d = F.create_map(F.lit("b"), F.lit("2"), F.lit("c"), F.lit("3"))
    assert _col(df, A.map_update("m", d))[0] == {"a": "1", "b": "2", "c": "3"}
    assert _col(df, A.map_setdefault("m", d))[0] == {"a": "1", "b": None, "c": "3"}
    assert _col(df, A.map_get("m", "b", "dflt"))[0] is None
    assert _col(df, A.map_get("m", "z", "dflt"))[0] == "dflt"


def test_truthy_and_lookup(spark):
    df = spark.createDataFrame([(0, 0, "", [], False), (1, 2, " ", [1], True), (2, None, None, None, None)],
                               "i int, n int, s string, a array<int>, b boolean")
    assert _col(df, truthy(df, "n")) == [False, True, False]
    assert _col(df, truthy(df, "s")) == [False, True, False]
    assert _col(df, truthy(df, "a")) == [False, True, False]
    assert _col(df, truthy(df, "b")) == [False, True, False]
    days = spark.createDataFrame([(0, "Sat"), (1, "Mon"), (2, "Xyz")], "i int, d string")
    label = lookup_label("d", {"weekend": ["Sat", "Sun"], "weekday": ["Mon", "Tue"]}, "unknown")
    assert _col(days, label) == ["weekend", "weekday", "unknown"]


def test_ranges(spark):
    assert [r[0] for r in linspace(spark, 0.0, 1.0, 5).collect()] == pytest.approx([0, 0.25, 0.5, 0.75, 1.0])
    assert [r[0] for r in arange(spark, 2, 11, 3).collect()] == [2, 5, 8]


def test_python_functions(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None), (3, 5.0)], "k int, v double")
    doubled = map_rows(df, lambda p: p.assign(v=p["v"] * 2), df.schema)
    assert sorted((r["k"], r["v"]) for r in doubled.collect() if r["v"] is not None) == [(1, 4.0), (3, 10.0)]
    assert sorted(r["k"] for r in keep_rows(df, lambda p: p["v"] > 3).collect()) == [3]
    rows = [("a", 1, 1.0), ("a", 2, 3.0), ("b", 1, 5.0), ("a", 3, 2.0)]
    g = spark.createDataFrame(rows, "key string, t int, x double")
    got = {r["key"]: r["folded"] for r in fold_groups(g, "key", ["t"], "x", lambda acc, x: acc * x).collect()}
    assert got == {"a": 6.0, "b": 5.0}
    pdf = pd.DataFrame(rows, columns=["key", "t", "x"])
    assert got["a"] == pdf[pdf.key == "a"].sort_values("t").x.prod()
