"""Removal of word passages that repeat, found by recompression.

A text's words become symbols. Each round gives every run of one symbol a name,
and every pair whose first symbol falls into one half of the alphabet and whose
second into the other. Names are 128-bit hashes of what they stand for, so they
are the same in all tasks, and equal passages get equal symbols except near
their ends. The sequences shrink by a constant factor in each round.

Spark then works from long passages to short ones:

1. Symbols of late rounds, two neighbours at a time, and whole texts are grouped
   by name. All but the first occurrence repeat, and need no further search.
2. Every window of ``width`` words outside those has an anchor: the symbol of the
   latest round whose existence follows from the window's words alone. Equal
   windows have equal anchors at the same place. Windows whose anchor occurs once
   are unique.
3. The few other windows are compared as a whole.

A window's first occurrence is never set aside in step 1, as its container would
then have an earlier copy with the window in it.

Defined results: null counts as an empty text; texts of fewer than ``width`` words
stay whole. Rows with a null id come last. Rows that share an id are ordered by
their text's hash; rows equal in both count as one document and get the same
result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.hot_keys import join_groups
from quarry.llm.storage import stored
from quarry.sources.tables import read_table

PASSAGE = pa.struct([("high", pa.int64()), ("low", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])
ANCHOR = pa.struct([("name", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])
PARSED = ("passages array<struct<high: long, low: long, start: int, stop: int>>, "
          "anchors array<struct<name: long, first: int, last: int>>")
RANGES = "array<struct<start: int, stop: int>>"
KEYS = "id long, mark long"
U = np.uint64


def _stir(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xA0761D6478BD642F)):
        x = (x ^ (x >> U(shift))) * U(factor)
    return x ^ (x >> U(32))


def joined_names(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Names, as two 64-bit halves, of the pairs of ``a`` and ``b``."""
    high = _stir(a[0] * U(0x9E3779B97F4A7C15) + _stir(b[0] + U(0xE7037ED1A0B428DB)))
    low = _stir(a[1] * U(0xC2B2AE3D27D4EB4F) + _stir(b[1] ^ U(0x8EBC6AF09C88C6E3)))
    return np.stack([high, low ^ (high >> U(17))])


def word_names(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Names of all words, and where each text's words begin and end among them."""
    words = [t.split() for t in texts]  # white space of ASCII
    digest = xxhash.xxh3_128_digest
    data = b"".join([digest(w) for ws in words for w in ws])
    return np.frombuffer(data, "<u8").reshape(-1, 2).T.copy(), np.cumsum([0, *map(len, words)])


class Symbols:
    """Symbols of several texts after some rounds, each with the words it covers.

    ``sure`` tells for each symbol from which words its existence follows.
    """

    def __init__(self, names: np.ndarray, ends: np.ndarray):
        n = names.shape[1]
        self.names, self.text = names, np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        self.start, self.stop = np.arange(n), np.arange(1, n + 1)
        self.sure = np.stack([self.start, self.stop])
        self.edges = ends

    def take(self, keep: np.ndarray) -> None:
        self.names, self.text, self.sure = self.names[:, keep], self.text[keep], self.sure[:, keep]
        self.start, self.stop = self.start[keep], self.stop[keep]

    def join_runs(self) -> None:
        """A run of one symbol becomes a symbol of that name and length."""
        same = (self.names[:, 1:] == self.names[:, :-1]).all(0) & (self.text[1:] == self.text[:-1])
        if same.any():
            first = np.flatnonzero(np.concatenate(([True], ~same)))
            size = np.diff(np.append(first, len(self.text)))
            stop, long = self.stop[first + size - 1], size > 1
            self.take(first)
            self.stop = stop
            self.names[:, long] = joined_names(self.names[:, long], np.stack([size[long].astype(U)] * 2))

    def join_pairs(self, turn: int) -> None:
        """Each symbol of the left half of the alphabet joins a following one of the right half."""
        right = (_stir(self.names[1] + U(turn * 0x9E3779B97F4A7C15 % 2 ** 64)) >> U(63)).astype(bool)
        next_one = np.append(self.text[1:] == self.text[:-1], False)
        joins = ~right & next_one & np.append(right[1:], False)
        joined = np.concatenate(([False], joins[:-1]))
        low, high = self.sure
        # A symbol that stays alone depends on the neighbour it might have joined; at a text's edge it is never sure.
        before = np.where(np.concatenate(([False], next_one[:-1])), np.roll(low, 1), self.edges[self.text] - 1)
        after = np.where(next_one, np.roll(high, -1), self.edges[self.text + 1] + 1)
        low = np.where(right & ~joined, before, low)
        high = np.where(joins, np.roll(high, -1), np.where(right, high, after))
        at = np.flatnonzero(joins)
        self.names[:, at] = joined_names(self.names[:, at], self.names[:, at + 1])
        self.stop[at] = self.stop[at + 1]
        self.sure = np.stack([low, high])
        self.take(~joined)


class Stretches:
    """Hashes of any stretch of the words."""

    def __init__(self, words: np.ndarray):
        factor = 0x9E3779B97F4A7C15
        powers, self.back = (np.full(len(words) + 1, f, U) for f in (factor, pow(factor, -1, 2 ** 64)))
        powers[0] = self.back[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.back, out=self.back)
        self.sums = np.concatenate((np.zeros(1, U), np.add.accumulate(words * powers[:-1])))

    def names(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _stir((self.sums[stop] - self.sums[start]) * self.back[start] + (stop - start).astype(U))


def anchors(levels: list[tuple[np.ndarray, ...]], words: Stretches, ends: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """(name, first window, last window, text) of the anchors, by the latest level that has one.

    The name covers all words from which the anchor's existence follows. They
    lie in each of its windows, and are more telling than the symbol's own.
    """
    sizes = np.maximum(np.diff(ends) - width + 1, 0)
    left = np.repeat(ends[:-1], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = []
    for turn, (text, low, high) in reversed(list(enumerate(levels))):
        at = np.searchsorted(low, left)
        at[at == len(low)] = 0
        fits = (low[at] >= left) & (high[at] <= left + width)
        window, symbol = left[fits], at[fits]
        if len(window):
            new = np.flatnonzero(np.concatenate(([True], (np.diff(symbol) != 0) | (np.diff(window) != 1))))
            last = np.append(new[1:], len(window)) - 1
            name = _stir(words.names(low[symbol[new]], high[symbol[new]]) + U(turn))
            found.append((name.view(np.int64), window[new], window[last], text[symbol[new]]))
        left = left[~fits]
    if not found:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    found = [np.concatenate(c) for c in zip(*found)]
    order = np.argsort(found[1], kind="stable")
    return tuple(c[order] for c in found)


def parse(texts: list[bytes], width: int, anchor_turns: int = 5, passage_turns: tuple[int, ...] = (9, 12, 18)):
    """The passages and anchors of each text, as Arrow lists."""
    names, ends = word_names(texts)
    words = Stretches(names[1])
    symbols, levels, passages = Symbols(names, ends), [], []

    def note(high, low, start, stop, text):
        long = stop - start >= width
        passages.append([c[long] for c in (high, low, start, stop, text)])
    for turn in range(anchor_turns + 1):
        levels.append((symbols.text, *symbols.sure))
        symbols.join_pairs(turn)
    turn = anchor_turns + 1
    while len(symbols.text):
        symbols.join_runs()
        symbols.join_pairs(turn)
        if turn in passage_turns:
            two = np.flatnonzero(symbols.text[1:] == symbols.text[:-1])
            both = joined_names(symbols.names[:, two], symbols.names[:, two + 1])
            note(*both, symbols.start[two], symbols.stop[two + 1], symbols.text[two])
        # A text is done once one symbol stands for all of it.
        count = np.bincount(symbols.text, minlength=len(texts))
        whole = count[symbols.text] == 1
        note(*symbols.names[:, whole], symbols.start[whole], symbols.stop[whole], symbols.text[whole])
        symbols.take(~whole)
        turn += 1
    high, low, start, stop, text = [np.concatenate(c) for c in zip(*passages)] if passages else [np.empty(0, U)] * 5
    order = np.argsort(text, kind="stable")
    text = text[order].astype(np.int64)
    begin = ends[text]
    first = pa.StructArray.from_arrays(
        [pa.array(high[order].view(np.int64)), pa.array(low[order].view(np.int64)),
         pa.array((start[order] - begin).astype(np.int32)), pa.array((stop[order] - begin).astype(np.int32))],
        fields=list(PASSAGE))
    name, begins, lasts, owner = anchors(levels, words, ends, width)
    second = pa.StructArray.from_arrays(
        [pa.array(name), pa.array((begins - ends[owner]).astype(np.int32)),
         pa.array((lasts - ends[owner]).astype(np.int32))], fields=list(ANCHOR))

    def lists(of, values):
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)), values)
    return lists(text, first), lists(owner, second)


def portions(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows with some ``size`` bytes of text, or one longer text."""
    for batch in batches:
        texts = [(t.as_py() or "").encode() for t in batch.column("text")]
        held = np.cumsum([len(t) + 100 for t in texts]) // size
        for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(held)) + 1):
            if len(part):
                yield batch.slice(part[0], len(part)), texts[part[0]:part[-1] + 1]


def parsed(rows: DataFrame, width: int) -> DataFrame:
    """(id, mark, passages, anchors) of each row."""
    def run(batches):
        for batch, texts in portions(batches):
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("mark"), *parse(texts, width)],
                                             ["id", "mark", "passages", "anchors"])
    return rows.mapInArrow(run, f"{KEYS}, {PARSED}")


def merged(ranges: list, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Ranges in order; those that share ``least`` words or more become one."""
    if not ranges:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    start, stop = np.array(sorted((r["start"], r["stop"]) for r in ranges)).T
    reach = np.maximum.accumulate(stop)
    new = np.concatenate(([True], start[1:] > reach[:-1] - least))
    return start[new], reach[np.append(np.flatnonzero(new)[1:], len(start)) - 1]


def open_anchors(rows: DataFrame, width: int) -> DataFrame:
    """The anchors of windows that don't lie within the row's ``ranges``."""
    def run(batches):
        for batch in batches:
            lists, values = batch.column("anchors"), batch.column("anchors").flatten()
            first, last = (values.field(f).to_numpy(zero_copy_only=False) for f in ("first", "last"))
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            keep = np.ones(len(values), bool)
            for i, ranges in enumerate(batch.column("ranges").to_pylist()):
                if ranges:
                    # Windows that start in one range and end in the next lie in both together if they share a window.
                    start, stop = merged(ranges, width - 1)
                    mine = slice(ends[i], ends[i + 1])
                    at = np.searchsorted(start, first[mine], "right") - 1
                    keep[mine] = (at < 0) | (last[mine] + width > stop[at])
            owner = np.repeat(np.arange(len(lists)), np.diff(ends))[keep]
            kept = values.filter(pa.array(keep))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), batch.column("mark").take(pa.array(owner)),
                 *kept.flatten()], ["id", "mark", "name", "first", "last"])
    return rows.mapInArrow(run, f"{KEYS}, name long, first int, last int")


def window_names(rows: DataFrame, width: int) -> DataFrame:
    """(id, mark, start, stop, high, low): every window of the row's ``ranges`` of first and last starts."""
    def run(batches):
        for batch, texts in portions(batches):
            names, ends = word_names(texts)
            starts, owner = [], []
            for i, ranges in enumerate(batch.column("ranges").to_pylist()):
                start, stop = merged(ranges)
                starts += [np.arange(a, b) + ends[i] for a, b in zip(start, stop)]
                owner += [np.full(sum(stop - start), i)]
            at, owner = np.concatenate([np.empty(0, np.int64), *starts]), np.concatenate(owner)
            total = np.zeros((2, len(at)), U)
            for k in range(width):
                total = total * np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], U) + names[:, at + k]
            begin = (at - ends[owner]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), batch.column("mark").take(pa.array(owner)), pa.array(begin),
                 pa.array(begin + np.int32(width)), *map(pa.array, total.view(np.int64))],
                ["id", "mark", "start", "stop", "high", "low"])
    return rows.mapInArrow(run, f"{KEYS}, start int, stop int, high long, low long")


def later_ranges(found: DataFrame) -> DataFrame:
    """The occurrences of (high, low) names that aren't the first of their name."""
    place = F.struct(F.col("id").isNull().alias("last"), "id", "mark", "start")
    groups = found.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).filter("n > 1")
    return join_groups(found, groups, ["high", "low"]).filter(place != F.col("first")).select("id", "mark", "start", "stop")


def per_row(ranges: DataFrame) -> DataFrame:
    """One list of ranges for each row; its length is bounded by the row's text."""
    return ranges.groupBy("id", "mark").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))


def with_ranges(rows: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    listed = ranges.select(F.col("id").alias("of"), F.col("mark").alias("marked"), "ranges")
    return rows.join(listed, rows["id"].eqNullSafe(listed["of"]) & (rows["mark"] == listed["marked"]), how).drop(
        "of", "marked")


def marked_rows(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """(id, mark, text); only texts whose id occurs more than once need a mark to be told apart, others have 0."""
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    again = stored(rows.groupBy(F.col("id").alias("of")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "repeated_ids")
    return rows.join(again, F.col("id").eqNullSafe(F.col("of")), "left").select(
        "id", F.when(F.col("n") > 1, F.xxhash64("text")).otherwise(0).alias("mark"), "text")


def repeated_words(rows: DataFrame, width: int) -> DataFrame:
    """(id, mark, ranges): the words that windows with an earlier copy cover, for rows (id, mark, text)."""
    symbols = stored(parsed(rows, width), "symbols")
    passages = symbols.select("id", "mark", F.explode("passages").alias("p")).select("id", "mark", "p.*")
    known = stored(per_row(later_ranges(passages)), "passages")
    left = stored(open_anchors(with_ranges(symbols.select("id", "mark", "anchors"), known, "left"), width), "anchors")
    shared = left.groupBy("name").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    open_windows = join_groups(left, shared, ["name"]).select(
        "id", "mark", F.col("first").alias("start"), (F.col("last") + 1).alias("stop"))
    asked = stored(per_row(open_windows), "open_windows")
    windows = stored(window_names(with_ranges(rows, asked, "inner"), width), "windows")
    return per_row(known.select("id", "mark", F.explode("ranges").alias("r")).select("id", "mark", "r.*").unionByName(
        later_ranges(windows)))


def kept_text(text: str | None, ranges: list | None) -> tuple[int, int, str]:
    """Number of words, number removed, and the rest joined by single blanks."""
    words = (text or "").encode().split()
    if not ranges:
        return len(words), 0, b" ".join(words).decode()
    start, stop = merged(ranges)
    rest, at = [], 0
    for a, b in zip(start.tolist(), stop.tolist()):
        rest += words[at:a]
        at = b
    rest += words[at:]
    return len(words), len(words) - len(rest), b" ".join(rest).decode()


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", width: int = 20) -> DataFrame:
    """Per row its id, ``n_words``, ``n_removed`` and ``kept``: the text without words that repeat an earlier passage.

    A word goes if a window of ``width`` words covers it whose words also start earlier.
    """
    rows = marked_rows(docs, id_column, text)
    ranges = stored(repeated_words(rows, width), "repeats")
    rest = F.udf(kept_text, "n_words long, n_removed long, kept string", useArrow=False)
    return with_ranges(rows, ranges, "left").select(F.col("id").alias(id_column), rest("text", "ranges").alias("r")).select(
        id_column, "r.*")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages of 20 words or more, and a digest of the rest."""
    docs = read_table(spark, sf_dir, "documents")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
