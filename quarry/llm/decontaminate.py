"""Benchmark decontamination: find test passages inside training documents and take them out.

A benchmark item is known by its windows of ``width`` consecutive normalised
words (an item of fewer words is one window). The windows go to every executor
as a hash set. Each document is scanned once: its words are mapped to the
benchmark's vocabulary, only runs of ``width`` known words are looked up, and a
lookup compares the whole window, so a hit is never a hash collision.

The benchmark is broadcast in blocks of at most ``block_bytes`` of text, one
pass over the documents per block, so a benchmark of any size fits.

Defined results: a null or empty text has no words and no hits; a null or empty
item has no windows; repeated items count once per ``item_id``; an item without
id can match, and is listed as an empty id.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.storage import columns, free_name, per_worker, stored
from quarry.sources.tables import read_table

# Letters and digits of ASCII, and every character beyond ASCII, in UTF-8.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

SCAN = T.StructType([
    T.StructField("n_words", T.LongType(), False),
    T.StructField("n_hit", T.LongType(), False),
    T.StructField("items", T.ArrayType(T.StringType(), False), False),
    # Hit stretches as word positions [first, last] and character positions [start, stop).
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField(n, T.LongType(), False) for n in ("first", "last", "start", "stop")]), False), False),
])


class PassageIndex:
    """The windows of some benchmark items, by length."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        self.vocabulary: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, set[str]]] = {}
        for item_id, text in items:
            words = _WORD.findall(text.encode().lower())
            if not words:
                continue
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int32)
            size = min(width, len(words))
            known = self.windows.setdefault(size, {})
            for i in range(len(ids) - size + 1):
                known.setdefault(ids[i:i + size].tobytes(), set()).add(item_id)

    def hits(self, ids: np.ndarray) -> tuple[np.ndarray, set[str]]:
        """Which words lie in a window, and the items of these windows."""
        edges, items = np.zeros(len(ids) + 1, np.int32), set()
        gaps = np.concatenate(([-1], np.flatnonzero(ids == 0), [len(ids)]))
        runs = np.diff(gaps) - 1
        for size, known in self.windows.items():
            for r in np.flatnonzero(runs >= size):
                first = int(gaps[r]) + 1
                packed = ids[first:int(gaps[r + 1])].tobytes()
                for i in range(int(runs[r]) - size + 1):
                    found = known.get(packed[4 * i:4 * (i + size)])
                    if found:
                        items |= found
                        edges[first + i] += 1
                        edges[first + i + size] -= 1
        return np.cumsum(edges[:-1]) > 0, items


def scan_text(text: str | None, before, index: PassageIndex) -> tuple:
    """Fields of SCAN for one text; ``before`` is the result of the passes so far."""
    data = (text or "").encode().lower()
    words = _WORD.findall(data)
    ids = np.fromiter(map(index.vocabulary.get, words, repeat(0)), np.int32, len(words))
    hit, items = index.hits(ids)
    if before is not None:
        if not items:
            return tuple(before)
        items |= set(before["items"])
        for s in before["spans"]:
            hit[s["first"]:s["last"] + 1] = True
    if not items:
        return len(words), 0, [], []
    ends = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    at = [m.span() for m in _WORD.finditer(data)]
    spans, done, chars = [], 0, 0
    for first, last in zip(ends[::2].tolist(), (ends[1::2] - 1).tolist()):
        chars += len(data[done:at[first][0]].decode())
        start, done = chars, at[last][1]
        chars += len(data[at[first][0]:done].decode())
        spans.append((first, last, start, chars))
    return len(words), int(hit.sum()), sorted(items), spans


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, name: str = "passages",
                  text: str = "text", block_bytes: int = 16 << 20) -> DataFrame:
    """``docs`` with the struct SCAN in column ``name``: word counts, matching items and hit stretches."""
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"),
                             F.col("text")).filter("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k)
        held = spark.sparkContext.broadcast([tuple(r) for r in block.collect()])
        scan = F.udf(lambda t, before, held=held: scan_text(t, before, per_worker(
            held, lambda items: PassageIndex(items, width))), SCAN, useArrow=False)
        if k:
            docs = stored(docs, "scanned")
        docs = docs.withColumn(name, scan(text, F.col(name) if k else F.lit(None)))
    return docs


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` less its hit stretches; what lies before and after a stretch is joined by a space."""
    piece = F.transform(spans, lambda s, i: F.substring(
        text, (F.when(i == 0, F.lit(0)).otherwise(F.get(spans, i - 1)["stop"]) + 1).cast("int"),
        (s["start"] - F.when(i == 0, F.lit(0)).otherwise(F.get(spans, i - 1)["stop"])).cast("int")))
    tail = F.substring(text, (F.element_at(spans, -1)["stop"] + 1).cast("int"), F.length(text))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat_ws(" ", piece, tail))


def decontaminate(docs: DataFrame, benchmark: DataFrame, width: int = 10, drop: bool = True) -> DataFrame:
    """The documents without benchmark passages, with their own columns.

    ``drop`` removes every document with a hit; otherwise only the hit
    stretches leave the text.
    """
    name = free_name(docs, "passages")
    found = find_passages(docs, benchmark, width, name)
    if drop:
        return found.filter(F.col(name)["n_hit"] == 0).select(*columns(docs, docs.columns))
    return found.withColumn("text", without_spans(F.col("text"), F.col(name)["spans"])).select(
        *columns(docs, docs.columns))


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: word count, words inside benchmark windows, and the matching items as a digest."""
    found = find_passages(read_table(spark, sf_dir, "documents").select("doc_id", "text"),
                          read_table(spark, sf_dir, "benchmark"))
    p = F.col("passages")
    return found.select(
        "doc_id", p["n_words"].alias("n_words"), p["n_hit"].alias("n_hit"),
        F.size(p["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(p["items"], ","), 256).alias("items_sha256"),
        (p["n_hit"] > 0).alias("contaminated"))
