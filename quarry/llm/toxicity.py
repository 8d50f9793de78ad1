"""Toxicity as an ordered severity, by cumulative-link regression on sparse text features.

A document has one score, a weighted sum over its distinct words: each word
brings a weight for itself and for each of its beginnings, which catches
inflected forms. As chance matches add up with length, an allowance that grows with the
square root of the number of distinct words comes off the score; it is learned with
the weights. The root suits toxic texts too, whose telling words repeat as they get longer. Ordered thresholds on that score separate the severity grades,
so all grades share the weights. The result is the expected grade.

Labels say only whether a document is toxic. Its grade comes from the share of
its words that hardly occur in clean documents: toxic documents are divided into
three grades of equal size by that share.

The model is fitted on about ``sample`` labelled documents, those whose ids have
the smallest hashes, or on all if there are fewer. A fifth of them is held out to choose the probability
from which a document counts as toxic. Scoring covers every document and its
whole text.

Defined results: null and empty texts score like any text without telling
words; labels that are null or conflict for an id count as missing or toxic;
without labels of both kinds nothing is toxic.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.storage import columns, free_name, hashed_share, per_worker, stored
from quarry.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
GRADES = 3
SEVERITY = T.StructType([
    T.StructField("expected", T.DoubleType(), False), T.StructField("grade", T.IntegerType(), False),
    T.StructField("toxic", T.BooleanType(), False)])


def distinct_words(text: str | None) -> list[str]:
    return list(set(WORD.findall((text or "").lower())))


def word_features(word: str) -> list[str]:
    """The word itself, and its beginnings of three to six letters with a star."""
    return [word, *(word[:n] + "*" for n in range(3, 7) if len(word) >= n)]


def text_size(words):
    """The square root of the number of distinct words, in thousands."""
    return np.sqrt(words / 1000)


@dataclass
class SeverityModel:
    """Weights by feature, the thresholds between grades 0, 1, 2 and 3, the probability that counts as toxic, and
    what comes off the score of a thousand distinct words."""

    weights: dict[str, float]
    thresholds: list[float]
    cut: float = 0.5
    allowance: float = 0.0


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_cumulative_link(rows: list[np.ndarray], sizes: np.ndarray, grades: np.ndarray, n_features: int,
                        steps: int = 600, rate: float = 0.1, penalty: float = 1e-3,
                        prior: float = 0.6) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights, allowance and thresholds of P(grade <= k) = sigmoid(threshold[k] - score).

    The score is the sum of a document's weights less the allowance times its size (see
    ``text_size``). The allowance covers at least the matches usual in clean documents.

    ``rows`` lists the features of each document, repeats counted; all speak for
    higher grades, so weights start from ``prior``, are drawn to it and aren't
    negative. Adam climbs the penalised likelihood; thresholds are a first one and positive gaps.
    """
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)
    top = int(grades.max())
    clean = grades == 0
    usual = np.bincount(feature[clean[owner]], minlength=n_features) / max(sizes[clean].sum(), 1e-3)
    share = np.array([(grades <= k).mean() for k in range(top)])
    start = np.log(share / (1 - share))
    at = np.concatenate([np.full(n_features, prior), [prior * usual.sum()], start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    first, second = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        gaps = np.exp(at[n_features + 2:])
        cuts = np.concatenate([[-np.inf], at[n_features + 1] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(owner, at[feature], len(rows)) - at[n_features] * sizes
        upper, lower = sigmoid(cuts[grades + 1] - score), sigmoid(cuts[grades] - score)
        upper[grades == top], lower[grades == 0] = 1, 0
        chance = np.maximum(upper - lower, 1e-12)
        slope = (upper + lower - 1) / len(rows)
        by_cut = np.bincount(grades + 1, upper * (1 - upper) / chance, top + 2) - np.bincount(
            grades, lower * (1 - lower) / chance, top + 2)
        by_cut = by_cut[1:top + 1] / len(rows)
        gradient = np.concatenate([
            np.bincount(feature, slope[owner], n_features) - penalty * (at[:n_features] - prior),
            [-slope @ sizes - penalty * (at[n_features] - prior * usual.sum())],
            [by_cut.sum()], by_cut[::-1].cumsum()[::-1][1:] * gaps])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        at = at + rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        at[:n_features] = np.maximum(at[:n_features], 0)
        at[n_features] = max(at[n_features], usual @ at[:n_features])
    gaps = np.exp(at[n_features + 2:])
    return at[:n_features], float(at[n_features]), at[n_features + 1] + np.concatenate([[0], np.cumsum(gaps)])


def train_severity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, features: int = 3_000) -> SeverityModel:
    """Fit on about ``sample`` labelled documents with the ``features`` that tell most."""
    known = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    chosen = hashed_share(known, "doc_id", sample)
    words = F.udf(distinct_words, T.ArrayType(T.StringType(), False), useArrow=False)
    # The chosen labels are about ``sample`` rows, whatever the corpus.
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "toxic", words("text").alias("words")), "labelled")
    # Near copies of a document would make its rare words look telling: one stays of those that
    # agree in their label and in the least hashes of their words.
    rows = stored(rows.withColumn("sketch", F.slice(F.array_sort(F.transform(
        "words", lambda w: F.xxhash64(w))), 1, 4)).groupBy("toxic", "sketch").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("words", "doc_id").alias("words")).drop("sketch"), "labelled")
    counts = rows.groupBy().agg(F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") == 0)).first()
    if not min(counts):
        return SeverityModel({}, [700.0] * GRADES)
    parts = F.udf(word_features, T.ArrayType(T.StringType(), False), useArrow=False)
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    table = rows.filter(~held_out).select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if(F.col("toxic") > 0).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
    table = table.select("bad", "good", F.explode(parts("word")).alias("feature")).groupBy("feature").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    sides = table.agg(F.sum("bad"), F.sum("good")).first()
    # Only what speaks for toxicity: at least five times as frequent there, and more so than chance
    # explains, in standard deviations. Long clean documents then gather no evidence either way.
    usual = (F.col("bad") + F.col("good")) * sides[0] / (sides[0] + sides[1])
    telling = table.withColumn("surprise", (F.col("bad") - usual) / F.sqrt(usual + 1)).filter(
        (F.col("surprise") > 3) & (F.col("bad") * sides[1] > 5 * F.col("good") * sides[0]))
    best = telling.orderBy(F.col("surprise").desc(), "feature").limit(features).collect()
    index = {r.feature: i for i, r in enumerate(best)}
    foul = {r.feature for r in best if r.bad * sides[1] > 20 * (r.good + 0.5) * sides[0]}
    held = docs.sparkSession.sparkContext.broadcast((index, foul))

    def encode(found):
        index, foul = held.value
        each = [word_features(w) for w in found]
        return ([index[f] for fs in each for f in fs if f in index],
                sum(not foul.isdisjoint(fs) for fs in each) / max(1, len(each)))
    encoded = F.udf(encode, "features ARRAY<INT>, share DOUBLE", useArrow=False)
    data = rows.select("doc_id", "toxic", held_out.alias("held"), F.size("words").alias("size"), encoded("words").alias("x")).select(
        "doc_id", "toxic", "held", "size", "x.*").orderBy("doc_id", "toxic").collect()
    toxic, held_rows = np.array([r.toxic > 0 for r in data]), np.array([r.held for r in data])
    sizes = text_size(np.array([r.size for r in data]))
    share, found = np.array([r.share for r in data]), [np.array(r.features, np.int64) for r in data]
    fit = ~held_rows if (toxic & ~held_rows).any() and (~toxic & ~held_rows).any() else ~held_rows | True
    grades = np.where(toxic, 1 + np.searchsorted(np.quantile(share[toxic], [1 / 3, 2 / 3]), share), 0)
    used, ranks = np.unique(grades[fit], return_inverse=True)  # few toxic documents may leave a grade out
    weights, allowance, cuts = fit_cumulative_link(
        [x for x, f in zip(found, fit) if f], sizes[fit], ranks, len(index))
    thresholds = [float(cuts[np.searchsorted(used, k) - 1]) for k in range(1, GRADES + 1) if k <= used[-1]]
    chance = sigmoid(np.array([weights[x].sum() for x in found]) - allowance * sizes - thresholds[0])
    judged = held_rows if toxic[held_rows].any() else fit
    return SeverityModel({f: float(weights[i]) for f, i in index.items()}, thresholds,
                         best_cut(chance[judged], toxic[judged]), allowance)


def best_cut(chance: np.ndarray, toxic: np.ndarray) -> float:
    """The probability with the best F1 score; in the middle of those that are equally good."""
    grid = np.geomspace(0.05, 0.95, 40)
    scores = np.array([2 * (toxic & (chance >= c)).sum() / (toxic.sum() + (chance >= c).sum()) for c in grid])
    return float(np.median(grid[scores == scores.max()]))


class Scorer(dict):
    """Word weights under a model, remembered for up to a million words."""

    def __init__(self, model: SeverityModel):
        super().__init__()
        self.model, self.cuts = model, np.array(model.thresholds)

    def __missing__(self, word: str) -> float:
        if len(self) >= 1_000_000:
            self.clear()
        weight = sum(self.model.weights.get(f, 0.0) for f in word_features(word))
        if len(word) <= 32:
            self[word] = weight
        return weight

    def severity(self, text: str | None) -> tuple[float, int, bool]:
        words = distinct_words(text)
        score = sum(sorted(map(self.__getitem__, words))) - self.model.allowance * text_size(len(words))
        above = sigmoid(score - self.cuts)  # P(grade > k)
        return float(above.sum()), int((above >= 0.5).sum()), bool(above[0] >= self.model.cut)


def score_severity(docs: DataFrame, model: SeverityModel, name: str = "severity", text: str = "text") -> DataFrame:
    """``docs`` with the struct ``name``: expected grade, most likely side of each threshold, and toxic."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    rate = F.udf(lambda t: per_worker(held, Scorer).severity(t), SEVERITY, useArrow=False)
    return docs.withColumn(name, rate(text))


def without_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The documents that the model doesn't find toxic, with their own columns."""
    name = free_name(docs, "severity")
    return score_severity(docs, model, name).filter(~F.col(name)["toxic"]).select(*columns(docs, docs.columns))


def document_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity grade of every document, learned from the labels."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = train_severity(docs, read_table(spark, sf_dir, "labels"))
    s = F.col("severity")
    return score_severity(docs, model).select("doc_id", s["expected"].alias("expected_severity"),
                                              s["grade"].alias("grade"), s["toxic"].alias("toxic"))
