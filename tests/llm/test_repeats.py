import random

import pytest
from pyspark.sql import functions as F

from quarry.llm.hot_keys import join_groups
from quarry.llm.repeats import without_repeats

SCHEMA = "doc_id long, text string"


def plain_repeats(rows, width):
    """Every window looked up among those before it, in order of the ids."""
    seen, out = set(), []
    for key, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i:i + width])
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((key, len(words), len(gone), kept))
    return sorted(out, key=str)


def made_up_rows(seed):
    """Texts that share passages, repeat themselves, and hold runs and cycles of words."""
    rnd = random.Random(seed)
    word = [f"w{i}" for i in range(300)] + ["É", "x\x1cy"]
    shared = [[rnd.choice(word) for _ in range(rnd.choice([8, 21, 60, 400]))] for _ in range(12)]
    shared += [["a"] * 30, ["a", "b"] * 20, ["a", "b", "c"] * 25, ["a"] * 45]
    rows = []
    for key in range(160):
        parts = [rnd.choice(shared) if rnd.random() < 0.5 else [rnd.choice(word) for _ in range(rnd.randrange(60))]
                 for _ in range(rnd.randrange(7))]
        words = [w for p in parts for w in p]
        if rows and rnd.random() < 0.3:
            words = rnd.choice(rows)[1].split()
            if rnd.random() < 0.6 and words:
                words[rnd.randrange(len(words))] = "changed"
        rows.append((key * 3 - 50, rnd.choice([" ", "\n", " \t"]).join(words)))
    return rows + [(1000, None), (1001, ""), (1002, " \n"), (1003, "one"), (None, rows[5][1])]


@pytest.mark.parametrize("width,seed", [(20, 1), (20, 2), (5, 3), (1, 4)])
def test_equals_looking_up_every_window(spark, width, seed):
    rows = made_up_rows(seed)
    got = without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4), width=width).collect()
    assert sorted(map(tuple, got), key=str) == plain_repeats(rows, width)


def test_equal_rows_count_as_one(spark):
    text = " ".join(map(str, range(30)))
    rows = [(1, text), (1, text), (2, text)]
    got = without_repeats(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "n_removed").collect()
    assert sorted(map(tuple, got)) == [(1, 0), (1, 0), (2, 30)]
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("most", [1, 3, 2000])
def test_groups_with_hot_keys(spark, most):
    rows = spark.range(1000).select(F.when(F.col("id") < 900, 0).otherwise(F.col("id")).alias("k"), "id")
    groups = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least")).filter("k <> 950")
    got = {(r.k, r.id, r.n, r.least) for r in join_groups(rows, groups, ["k"], most).collect()}
    assert got == {(0, i, 900, 0) for i in range(900)} | {(i, i, 1, i) for i in range(900, 1000) if i != 950}
