"""Scoring texts with a hidden Markov language model.

Hidden states carry what the neighbouring words have in common, such as language
or layout. Each state emits word classes: a frequent word is a class of its own,
other words share a class by their last two letters, and a word's share of its
class follows from corpus counts. That makes a full distribution over words with
a bounded number of parameters.

Training is Baum-Welch. Every pass sums expected counts inside the partitions and
merges them in a tree; the first passes run on a bounded sample to find the
states, the last ones on all training text, cut into stretches. Scoring is the
scaled forward recursion over whole texts, for many texts at a time.

Word counts stay distributed. The most frequent words are broadcast, the rest are
joined.

Defined results: null counts as an empty text, which is an end mark alone; a null
id counts as training text; without training text every class is equally likely.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import hashed_share, per_worker, stored
from quarry.sources.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENDINGS = 1024  # shared classes; they follow the end mark, which is class 0
ENCODED = ("n_tokens LONG, n_known LONG, count_log DOUBLE, share_log DOUBLE, codes BINARY, rare ARRAY<STRING>")


def text_words(text: Column) -> Column:
    """Words between white space, with A-Z in lower case."""
    return F.filter(F.split(F.translate(text, UPPER, UPPER.lower()), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def ending_class(word: Column) -> Column:
    return (1 + F.pmod(F.crc32(F.right(word, F.lit(2)).cast("binary")), F.lit(ENDINGS))).cast("int")


@dataclass
class Vocabulary:
    """The most frequent words with their counts, best first, and what is known of the classes."""

    words: list[tuple[str, int]]
    own: int  # so many of them are classes of their own
    class_size: np.ndarray  # counts plus one for every word of a shared class, and one for unknown words
    ends: int  # texts seen in training


class Encoder:
    """Turns a text into class codes, and adds up what doesn't depend on the order of its words."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.index = {w.encode(): i for i, (w, _) in enumerate(vocabulary.words)}
        self.code = np.array([1 + ENDINGS + i if i < vocabulary.own else self.ending(w)
                              for i, (w, _) in enumerate(vocabulary.words)] + [0], np.uint16)
        self.log_count = np.log10(np.array([n for _, n in vocabulary.words] + [0], float) + 1)
        self.log_size = np.log10(vocabulary.class_size)

    @staticmethod
    def ending(word: str) -> int:
        return 1 + zlib.crc32(word[-2:].encode()) % ENDINGS

    def encode(self, text: str | None) -> tuple:
        words = (text or "").encode().lower().split()
        at = np.fromiter((self.index.get(w, -1) for w in words), np.int64, len(words))
        codes = self.code[at]
        unknown = np.flatnonzero(at < 0)
        rare = [words[i].decode() for i in unknown.tolist()]
        codes[unknown] = [self.ending(w) for w in rare]
        shared = codes <= ENDINGS
        counts = self.log_count[at]
        return (len(words) + 1, len(words) - len(rare) + (self.v.ends > 0),
                float(counts.sum() + np.log10(self.v.ends + 1)),
                float(counts[shared].sum() - self.log_size[codes[shared]].sum()),
                np.append(codes, np.uint16(0)).tobytes(), rare)


@dataclass
class HiddenMarkov:
    start: np.ndarray  # by state
    move: np.ndarray  # from state, to state
    emit: np.ndarray  # by class and state


def packs(texts: Iterable[np.ndarray], tokens: int = 1_000_000, longest: int | None = None) -> Iterator[list]:
    """Lists of (position, codes) with at most ``tokens`` codes or one text, cut at ``longest`` codes."""
    pack, size = [], 0
    for k, codes in enumerate(texts):
        for i in range(0, len(codes), longest or len(codes)):
            part = codes[i:i + longest] if longest else codes
            if pack and size + len(part) > tokens:
                yield pack
                pack, size = [], 0
            pack.append((k, part))
            size += len(part)
    if pack:
        yield pack


def side_by_side(pack: list) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Texts by falling length; their codes step by step; and how many texts reach each step."""
    pack = sorted(pack, key=lambda p: -len(p[1]))
    lengths = np.array([len(codes) for _, codes in pack])
    alive = len(pack) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
    first = np.concatenate([[0], np.cumsum(alive)])
    flat = np.empty(first[-1], np.int64)
    for row, (_, codes) in enumerate(pack):
        flat[first[:len(codes)] + row] = codes
    return [k for k, _ in pack], flat, first


def log_likelihood(model: HiddenMarkov, pack: list) -> Iterator[tuple[int, float]]:
    """(position, log10 probability) of each text, by the scaled forward recursion."""
    order, flat, first = side_by_side(pack)
    total, state = np.zeros(len(order)), None
    for a, b in zip(first, first[1:]):
        state = model.emit[flat[a:b]] * (model.start if state is None else state[:b - a] @ model.move)
        scale = state.sum(1)
        state /= scale[:, None]
        total[:b - a] += np.log10(scale)
    return zip(order, total.tolist())


def expected_counts(model: HiddenMarkov, texts: Iterable[np.ndarray], longest: int = 256) -> list[np.ndarray]:
    """Baum-Welch counts of starts, moves and emissions over some texts."""
    start, move, emit = (np.zeros_like(x) for x in (model.start, model.move, model.emit))
    for pack in packs(texts, 200_000, longest):  # some 100 MB of state tables at a time
        _, flat, first = side_by_side(pack)
        given, forward, scales = model.emit[flat], np.empty((len(flat), len(start))), np.empty(len(flat))
        for t, (a, b) in enumerate(zip(first, first[1:])):
            state = given[a:b] * (forward[first[t - 1]:][:b - a] @ model.move if t else model.start)
            scales[a:b] = state.sum(1)
            forward[a:b] = state / scales[a:b, None]
        backward = np.ones_like(forward)
        for t in range(len(first) - 2, 0, -1):
            a, b, before = first[t], first[t + 1], first[t - 1]
            later = given[a:b] * backward[a:b] / scales[a:b, None]
            move += forward[before:before + b - a].T @ later * model.move
            backward[before:before + b - a] = later @ model.move.T
        seen = forward * backward
        start += seen[:first[1]].sum(0)
        for k in range(len(start)):
            emit[:, k] += np.bincount(flat, seen[:, k], len(emit))
    return [start, move, emit]


def normalised(start: np.ndarray, move: np.ndarray, emit: np.ndarray, prior: float = 20.0) -> HiddenMarkov:
    """Probabilities from counts. Rare classes lean on their frequency over all states, and none is impossible."""
    overall = emit.sum(1) + 0.1
    emit = emit + prior * len(emit) ** 0.5 * (overall / overall.sum())[:, None]
    return HiddenMarkov((start + 0.1) / (start + 0.1).sum(), (move + 0.1) / (move + 0.1).sum(1, keepdims=True),
                        emit / emit.sum(0))


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The words from the lowest frequency on that at most ``most`` words reach, in steps of an eighth octave."""
    step = F.floor(8 * F.log2("n"))
    reached, lowest = 0, float("inf")
    for r in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        reached += r["count"]
        if reached > most:
            break
        lowest = r.step
    return counts.filter(step >= lowest)


def codes_of(rows: Iterable) -> Iterator[np.ndarray]:
    return (np.frombuffer(r.codes, np.uint16) for r in rows)


def train(texts: DataFrame, classes: int, states: int = 8, sample: int = 4_000, first_passes: int = 12,
          full_passes: int = 2) -> HiddenMarkov:
    """Fit on the column ``codes``: some passes over about ``sample`` texts, then passes over all.

    ``row`` is a unique number of each text.
    """
    context = texts.sparkSession.sparkContext
    some = stored(hashed_share(texts, "row", sample).repartition(8), "sample")
    seeds = [np.bincount(c, minlength=classes) for c in codes_of(
        some.filter(F.length("codes") > 200).orderBy(F.xxhash64("row", F.lit(1))).limit(states).collect())]
    seeds += [np.random.default_rng(k).random(classes) for k in range(states - len(seeds))]
    emit = np.stack([s / s.sum() for s in seeds], 1)
    model = normalised(np.ones(states), np.eye(states) * 50 + 1, 100 * emit + 20 * emit.mean(1, keepdims=True))
    for table, passes in ((some, first_passes), (texts, full_passes)):
        for _ in range(passes):
            held = context.broadcast(model)
            counts = table.select("codes").rdd.mapPartitions(
                lambda rows, held=held: [expected_counts(held.value, codes_of(rows))]).treeReduce(
                lambda a, b: [x + y for x, y in zip(a, b)])
            model = normalised(*counts)
    return model


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text: str = "text",
                frequent: int = 100_000, own: int = 16_000, **options) -> DataFrame:
    """Per row: its id, ``held_out``, token counts, ``base_score`` and ``score``, both log10 probabilities.

    Counts and the model come from the rows where ``held_out`` is false. The
    base score is that of single words with one added to each count.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"), held_out.alias("held_out"))
    learned = docs.filter(~F.col("held_out"))
    counts = stored(learned.select(F.explode(text_words(F.col("text"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")), "word-counts")
    ends = learned.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, kinds = words + ends, distinct + (ends > 0)
    best = [(r.word, r.n) for r in frequent_words(counts, frequent).collect()]
    best.sort(key=lambda w: (-w[1], w[0]))
    size = np.ones(1 + ENDINGS)
    for r in counts.groupBy(ending_class(F.col("word")).alias("k")).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        size[r.k] += r.n
    for word, n in best[:own]:
        size[Encoder.ending(word)] -= n + 1
    held = context.broadcast(Vocabulary(best, min(own, len(best)), size, ends))
    encode = F.udf(lambda t: per_worker(held, Encoder).encode(t), ENCODED, useArrow=False)
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "id", "held_out",
                              encode("text").alias("e")).select("row", "id", "held_out", "e.*"), "encoded")

    known = rows.filter(~F.col("held_out")).select("row", "codes")
    classes = 1 + ENDINGS + min(own, len(best))
    flat = HiddenMarkov(np.ones(1), np.ones((1, 1)), np.full((classes, 1), 1 / classes))
    model = context.broadcast(train(known, classes, **options) if ends else flat)

    def likelihood(part):
        names: list[int] = []

        def texts():
            for r in part:
                names.append(r.row)
                yield np.frombuffer(r.codes, np.uint16)
        for pack in packs(texts()):
            for k, value in log_likelihood(model.value, pack):
                yield names[k], value
    scored = docs.sparkSession.createDataFrame(
        rows.select("row", "codes").rdd.mapPartitions(likelihood), "row LONG, order_log DOUBLE")
    # Words beyond the broadcast ones find their counts by a join.
    rest = rows.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 1)).alias("rest_log"), F.count(F.lit(1)).alias("rest_known"))
    rest_log, rest_known = (F.coalesce(c, F.lit(0)) for c in ("rest_log", "rest_known"))
    return rows.drop("codes", "rare").join(scored, "row").join(rest, "row", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens", (F.col("n_known") + rest_known).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("count_log") + rest_log - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"),
        (F.col("order_log") + F.col("share_log") + rest_log).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score of every document; a seventh of them, by a checksum of the id, is held out from training."""
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(7))
    return score_texts(read_table(spark, sf_dir, "documents"), fold == 2)
