import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.hmm import HiddenMarkov, document_scores, expected_counts, log_likelihood, normalised, packs, score_texts


def made_up_model(rng, states=3, classes=4):
    share = lambda *shape: (x := rng.random(shape) + 0.1) / x.sum(-1, keepdims=True)
    return HiddenMarkov(share(states), share(states, states), share(states, classes).T.copy())


def paths(model, codes):
    """(states, probability) of every way through the states."""
    for way in itertools.product(range(len(model.start)), repeat=len(codes)):
        p = model.start[way[0]] * model.emit[codes[0], way[0]]
        for a, b, c in zip(way, way[1:], codes[1:]):
            p *= model.move[a, b] * model.emit[c, b]
        yield way, p


def test_likelihood_and_counts_match_all_paths():
    rng = np.random.default_rng(3)
    model = made_up_model(rng)
    texts = [rng.integers(0, 4, n).astype(np.uint16) for n in (5, 1, 6, 3, 5)]
    start, move, emit = (np.zeros_like(x) for x in (model.start, model.move, model.emit))
    for size in (7, 100):
        found = dict(p for pack in packs(texts, size) for p in log_likelihood(model, pack))
        for k, codes in enumerate(texts):
            assert found[k] == pytest.approx(math.log10(sum(p for _, p in paths(model, codes))))
    for codes in texts:
        total = sum(p for _, p in paths(model, codes))
        for way, p in paths(model, codes):
            start[way[0]] += p / total
            for a, b in zip(way, way[1:]):
                move[a, b] += p / total
            for c, k in zip(codes, way):
                emit[c, k] += p / total
    for ours, plain in zip(expected_counts(model, texts), (start, move, emit)):
        assert np.allclose(ours, plain)


def test_passes_raise_the_likelihood():
    rng = np.random.default_rng(5)
    texts = [rng.integers(0, 5, 60) + 5 * (k % 2) for k in range(40)]
    model, values = made_up_model(rng, 2, 10), []
    model.move = np.array([[0.9, 0.1], [0.1, 0.9]])
    for _ in range(30):
        values.append(sum(v for _, v in log_likelihood(model, list(enumerate(texts)))))
        model = normalised(*expected_counts(model, texts), prior=0.01)
    assert all(b > a - 1 for a, b in zip(values, values[1:])) and values[-1] > -40 * 60 * math.log10(6)


def test_base_scores_and_total_probability(spark):
    rnd = random.Random(4)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("x", "É", "yz")]
    rows = [(i, " ".join(rnd.choice(words[:6 + 18 * (i % 2)]) for _ in range(rnd.randint(0, 60)))) for i in range(150)]
    rows += [(500, None), (501, ""), (None, "Ax\taX\nnever-seen"), (502, "never-seen " * 30_000), (7, rows[7][1])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id LONG, text STRING, score STRING")
    held_out = F.coalesce(F.col("doc_id") % 3 == 1, F.lit(False))
    out = score_texts(df, held_out, frequent=10, own=5, sample=50, first_passes=3, full_passes=1).collect()
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").split() + [None]
    seen = Counter(w for key, t in rows if key is None or key % 3 != 1 for w in lower(t))
    total, kinds = sum(seen.values()), len(seen)
    expected = sorted((len(lower(t)), sum(w in seen for w in lower(t)), round(sum(
        math.log10((seen[w] + 1) / (total + kinds + 1)) for w in lower(t)), 4)) for _, t in rows)
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 4)) for r in out) == expected
    assert {r.train_tokens for r in out} == {total} and all(r.score < 0 for r in out)


def test_probabilities_of_all_one_word_texts_stay_below_one(spark):
    words = [f"w{i}" for i in range(30)]
    rows = [(3 * i, f"{w} {w}" if i % 2 else w) for i, w in enumerate(words)] + [(3 * i + 1, w) for i, w in enumerate(words)]
    df = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    out = score_texts(df, F.col("doc_id") % 3 == 1, frequent=10, own=5, first_passes=2, full_passes=1)
    total = sum(10 ** r.score for r in out.filter("held_out").collect())
    assert 0 < total < 1


def test_no_training_text(spark, odd):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id LONG, text STRING")
    assert [r.base_score for r in score_texts(df, F.lit(True)).collect()] == [0, 0]
    assert score_texts(df.limit(0), F.lit(False)).count() == 0


def test_held_out_texts_score_above_single_words(spark, odd):
    out = document_scores(spark, odd).filter("held_out")
    better, n = out.agg(F.count_if(F.col("score") > F.col("base_score")), F.count(F.lit(1))).first()
    assert better > 0.9 * n > 50
