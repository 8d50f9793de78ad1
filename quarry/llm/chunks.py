"""Exact deduplication through recipes of content-defined chunks.

A text without white space is cut where its own bytes say so, so equal
stretches give equal chunks wherever they stand. Every distinct chunk becomes
one identifier, and the contents behind an identifier are compared, so it stands
for one content only. A document is then a recipe: the ordered list of its
chunks' identifiers. Documents are equal when their recipes are, and only
recipes are grouped. A long document moves once, chunk by chunk; what many
documents share is merged before it moves.

Defined results: null counts as an empty text; empty texts are equal to each
other; of rows that tie in every respect one stays.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.storage import columns, stored
from quarry.sources.tables import read_table

WHITE = b"\x20\x09\x0a\x0b\x0c\x0d"

CUT = T.StructType([
    T.StructField("sha256", T.StringType(), False),
    T.StructField("chunks", T.ArrayType(T.StructType([
        T.StructField("digest", T.BinaryType(), False), T.StructField("content", T.BinaryType(), False)]), False), False),
])


def boundaries(data: bytes, mean: int, block: int = 1 << 20) -> list[int]:
    """Where chunks end: after places whose last eight bytes hash below 1 / ``mean``.

    Chunks have a quarter of ``mean`` at least and eight times ``mean`` at most.
    """
    found, multiplier, limit = [np.empty(0, np.int64)], np.uint64(0x9E3779B97F4A7C15), np.uint64((1 << 64) // mean)
    for first in range(0, max(len(data) - 7, 0), block):
        part = np.frombuffer(data, np.uint8, min(block + 7, len(data) - first), first)
        values = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(part, 8)).view("<u8").ravel() * multiplier
        values ^= values >> np.uint64(32)
        found.append(np.flatnonzero(values * multiplier < limit) + first + 8)
    places, ends, start = np.concatenate(found), [], 0
    while start < len(data):
        i = np.searchsorted(places, start + mean // 4)
        start = min(int(places[i]) if i < len(places) else len(data), start + 8 * mean, len(data))
        ends.append(start)
    return ends


def cut_text(text: str | None, mean: int = 4096) -> tuple[str, list[tuple[bytes, bytes]]]:
    """The SHA-256 of a text without white space, and its chunks in order as (digest, content)."""
    data = (text or "").encode().translate(None, WHITE)
    chunks, start = [], 0
    for end in boundaries(data, mean):
        content = data[start:end]
        chunks.append((hashlib.blake2b(content, digest_size=16).digest(), content))
        start = end
    return hashlib.sha256(data).hexdigest(), chunks


def recipes(docs: DataFrame, keep: list[str], text: str = "text", mean: int = 4096) -> DataFrame:
    """The columns ``keep`` with ``sha256`` and ``recipe``, the ordered chunk identifiers.

    An identifier is a chunk's digest. Should different contents ever share
    one, the identifier is extended by the content's SHA-256.
    """
    cut = F.udf(lambda t: cut_text(t, mean), CUT, useArrow=False)
    rows = stored(docs.select(*columns(docs, keep), cut(text).alias("_cut")), "chunks")
    store = rows.select(F.explode("_cut.chunks").alias("c")).groupBy(F.col("c.digest").alias("digest")).agg(
        F.min("c.content").alias("low"), F.max("c.content").alias("high"))
    # None, unless two contents collide in 128 bits.
    shared = [F.lit(bytes(r.digest)) for r in store.filter("low <> high").select("digest").collect()]

    def identifier(chunk):
        if not shared:
            return chunk["digest"]
        return F.when(chunk["digest"].isin(shared), F.concat(
            chunk["digest"], F.unhex(F.sha2(chunk["content"], 256)))).otherwise(chunk["digest"])
    return rows.select(*columns(rows, keep), F.col("_cut.sha256").alias("sha256"),
                       F.transform("_cut.chunks", identifier).alias("recipe"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", mean: int = 4096) -> DataFrame:
    """Per row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the most characters stays, then the least id.
    """
    rows = docs.select(F.struct(
        F.col(id_column).alias("id"), F.coalesce(F.length(text), F.lit(0)).alias("n_chars"),
        F.monotonically_increasing_id().alias("number")).alias("row"), F.col(text).alias("text"))
    listed = stored(recipes(rows, ["row"], "text", mean), "recipes")
    order = F.struct(-F.col("row.n_chars"), F.col("row.id").isNull(), F.col("row.id").alias("id"),
                     F.col("row.number").alias("number"))
    groups = listed.groupBy("recipe").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size"))
    return listed.join(groups, "recipe").select(
        F.col("row.id").alias(id_column), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("first.number") == F.col("row.number")).alias("kept"), F.col("sha256").alias("text_sha256"))


def document_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of equal texts, white space aside, and the row that stays."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))
