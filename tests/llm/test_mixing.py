import collections

import pytest

from quarry.llm.mixing import mix_sources, mixed_documents

SCHEMA = "doc_id LONG, source STRING, text STRING, hash STRING, plan STRING"


def made_up(spark):
    rows = [(i, f"s{i % 4}" if i % 9 else None, "w " * (1 + i * 7 % 40), "h", "z") for i in range(3000)]
    rows += [(5000, "s1", None, "h", "z"), (5001, "s2", " \n", "h", "z"), (5002, "only-empty", "", "h", "z"),
             (5003, "s3", "tab\tand\nline  end", "h", "z"), (5003, "s3", "tab\tand\nline  end", "h", "z")]
    return rows, spark.createDataFrame(rows, SCHEMA)


def expected_targets(rows, weights, most):
    size = collections.Counter()
    for r in rows:
        size[r[1]] += len((r[2] or "").split())
    names = sorted((s for s in size if s is not None)) + [None] * (None in size)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped = set()
    while True:
        free = sum(weight[s] for s in names if s not in capped)
        left = sum(size.values()) - sum(most * size[s] for s in capped)
        target = {s: most * size[s] if s in capped else left * weight[s] / free for s in names}
        over = {s for s in names if target[s] > most * size[s]} | capped
        if over == capped:
            return size, target
        capped = over


@pytest.mark.parametrize("weights", [(1, 2, 3), (1, 50, 1)])
def test_targets_and_taken_words(spark, weights):
    rows, df = made_up(spark)
    size, target = expected_targets(rows, weights, 3)
    out = mix_sources(df, weights=weights).collect()
    assert len(out) == len(rows)
    taken = collections.Counter()
    for r in out:
        assert r.mix["size"] == len((r.text or "").split()) and 0 <= r.mix.copies <= 3
        assert r.mix.source_size == size[r.source]
        assert r.mix.target == pytest.approx(target[r.source])
        taken[r.source] += r.mix["size"] * r.mix.copies
    for s in size:
        assert abs(taken[s] - target[s]) <= 40  # one document at most
    again = mix_sources(df.repartition(7), weights=weights).collect()
    assert sorted(map(str, out)) == sorted(map(str, again))


def test_mixed_documents_repeat_rows(spark):
    _, df = made_up(spark)
    mixed = mixed_documents(df, weights=(1, 50, 1))
    assert mixed.columns == df.columns
    copies = {r.doc_id: r.mix.copies for r in mix_sources(df, weights=(1, 50, 1)).filter("doc_id < 3000").collect()}
    seen = collections.Counter(r.doc_id for r in mixed.filter("doc_id < 3000").collect())
    assert seen == {k: v for k, v in copies.items() if v}


def test_empty_table(spark):
    _, df = made_up(spark)
    assert mix_sources(df.limit(0)).count() == 0
    assert {r.mix.copies for r in mix_sources(df.filter("doc_id IN (5000, 5002)")).collect()} == {0}
