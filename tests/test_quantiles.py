import random

import numpy as np
import pytest

from quarry.operators import quantiles
from quarry.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("few", [100_000, 5])
def test_equals_sorting_each_group(spark, monkeypatch, few):
    monkeypatch.setattr(quantiles, "FEW", few)
    rnd = random.Random(8)
    values = {"cents": [round(rnd.lognormvariate(3, 1), 2) for _ in range(900)], "one": [4.5], "same": [7.0] * 50,
              "signs": [rnd.gauss(0, 1) * 10 ** rnd.randint(-9, 9) for _ in range(700)] + [0.0, -0.0],
              "close": [1 + k * 2.0 ** -52 for k in range(300)], "far": [5e-324, -1e308, 1e300, 3e-310]}
    rows = [(k, v) for k, vs in values.items() for v in vs] + [("none", None), (None, 1.0), ("one", None)]
    rnd.shuffle(rows)
    qs = [0, 0.25, 0.5, 0.95, 1]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    got = exact_quantiles(df, ["k"], "v", qs)
    assert "rangepartitioning" not in got._jdf.queryExecution().toString()
    got = {r[0]: r[1:] for r in got.collect()}
    assert got.keys() == values.keys()
    for k, vs in values.items():
        assert got[k] == pytest.approx(np.quantile(vs, qs).tolist(), rel=1e-12)


def test_whole_column(spark):
    df = spark.range(101).selectExpr("IF(id < 60, 3, id) AS v")
    assert exact_quantiles(df, [], "v", [0.5, 0.95]).first() == (3.0, 95.0)
    assert exact_quantiles(df.filter("v < 0"), [], "v", [0.5]).count() == 0
