import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.llm.negatives import Anchors, as_vectors, embedding_hard_negatives, hard_negatives, spanning_tree
from quarry.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain_negatives(rows, every, positives=5, negatives=5):
    """All anchors against all rows, scored one by one."""
    usable = [(k, label, [math.floor(256 * x) for x in v]) for k, v, label, *_ in rows
              if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, (anchor, label, a) in enumerate(usable):
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), k, same)
                        for j, (k, same, v) in enumerate(usable) if j != i)
        for s, k, _ in [r for r in scored if r[2] == label][:positives]:
            fits = [r for r in scored if r[2] != label and 80 * -s <= 100 * -r[0] <= 100 * -s][:negatives]
            out += [(anchor, k, n, other, -s, -t) for n, (t, other, _) in enumerate(fits, 1)]
    return sorted(out)


def made_up_rows():
    rnd = random.Random(3)
    centres = [[rnd.gauss(0, 0.3) for _ in range(12)] for _ in range(6)]
    rows = [(k, [c + rnd.gauss(0, 0.1) for c in rnd.choice(centres)], rnd.randrange(3), "x") for k in range(700)]
    odd = [(700, None, 1, None), (701, [], 1, None), (702, [1.0, None], 1, None), (703, [float("nan")], 1, None),
           (704, [float("inf")], 1, None), (710, [0.5] * 12, None, None), (720, [0.5, 0.5], 1, None),
           (730, [0.5] * 14, 1, None), (740, [0.0] * 12, 2, None), (750, [0.25] * 12, 9, None)]
    return rows + odd + rows[:40]  # ties and repeated anchors


@pytest.mark.parametrize("held", [30, 1 << 15])
def test_equals_scoring_all_rows(spark, held):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    vectors = as_vectors(table, "vec_id", "embedding", F.col("label"))
    got = hard_negatives(vectors, F.col("id") % 10 == 0, held=held).collect()
    stored = [(r.vec_id, r.embedding, r.label) for r in table.collect()]  # as 32-bit floats
    assert sorted(map(tuple, got)) == plain_negatives(stored, 10)


def test_every_hundredth_embedding(spark, sf001):
    rows = [(r.vec_id, r.embedding, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label)
            for r in read_table(spark, sf001, "embeddings").collect()]
    got = sorted(map(tuple, embedding_hard_negatives(spark, sf001).collect()))
    assert got == plain_negatives(rows, 100) and got


def test_bounds_spare_far_candidates():
    import numpy as np
    rnd = np.random.default_rng(1)
    near, far = rnd.integers(90, 110, (40, 8)), -rnd.integers(90, 110, (500, 8))

    class Row:
        def __init__(self, i, v):
            self.row, self.label, self.vector, self.positives = i, 0, v.tolist(), []
    anchors = Anchors([Row(i, v) for i, v in enumerate(near)], 8, np.float64)
    scored = sum(len(found) for _, found, _ in anchors.scores(far.astype(float), lambda _: 0, lambda _: np.inf))
    assert scored == 500  # those of the root alone
    order, parent, edge = spanning_tree(near)
    assert parent[order[0]] == -1 and len(set(order)) == 40 and (edge[order[1:]] > 0).all()


def test_no_rows_and_huge_scores(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(as_vectors(none, "vec_id", "embedding", F.col("label")), F.lit(True)).count() == 0
    large = spark.createDataFrame([(0, [3e30], 1, ""), (1, [1.0], 1, "")], SCHEMA)
    with pytest.raises(ValueError):
        hard_negatives(as_vectors(large, "vec_id", "embedding", F.col("label")), F.lit(True)).count()
