"""Sharding through fixed virtual slots.

Records are hashed into a few thousand virtual slots, once and for good. Bytes
are summed by slot, and a small versioned map says which shard holds which
slot. Moving data means editing the map: a rebalance moves only the slots that
it must, a record's slot never changes.

A slot that is too heavy for one shard, because one key holds many rows, is
dealt out in parts by the rows' position inside the slot, and the parts are
mapped like slots.

Everything that touches records is DataFrame code. Only the map, which has a few
thousand rows whatever the data, is worked on in the driver.

Defined results: a null text has size ``overhead``; null keys are hashed like
any other; rows equal in every column are spread like other rows; an empty table
gives an empty result.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import columns, stored
from quarry.sources.tables import read_table

SLOTS = 4096
MAP_SCHEMA = "version INT, slot INT, part LONG, parts LONG, bytes LONG, rows LONG, shard INT"


def slot_parts(slots: Sequence, shards: int) -> list[tuple[int, int]]:
    """(slot, parts): a slot of over a sixteenth of a shard's bytes is divided."""
    limit = max(1, sum(s["bytes"] for s in slots) // (16 * shards))
    return [(s["slot"], min(s["rows"], -(-s["bytes"] // limit))) for s in slots]


def balance(entries: list[dict], shards: int) -> list[dict]:
    """A first map: the heaviest entry goes to the lightest shard, again and again."""
    heap = [(0, k) for k in range(shards)]
    placed = []
    for e in sorted(entries, key=lambda e: (-e["bytes"], e["slot"], e["part"])):
        held, shard = heap[0]
        heapq.heapreplace(heap, (held + e["bytes"], shard))
        placed.append({**e, "version": 1, "shard": shard})
    return placed


def rebalance(placed: list[dict], shards: int) -> list[dict]:
    """The map's next version for ``shards`` shards.

    Entries leave shards that no longer exist and those above the new mean, and
    go to the lightest shards; all others stay where they are.
    """
    mean = sum(e["bytes"] for e in placed) / shards
    load, kept, moving = defaultdict(int), [], []
    for e in sorted(placed, key=lambda e: (-e["bytes"], e["slot"], e["part"])):
        if e["shard"] < shards and load[e["shard"]] + e["bytes"] <= mean:
            load[e["shard"]] += e["bytes"]
            kept.append(e)
        else:
            moving.append(e)
    heap = [(load[k], k) for k in range(shards)]
    heapq.heapify(heap)
    for e in moving:
        held, shard = heap[0]
        heapq.heapreplace(heap, (held + e["bytes"], shard))
        kept.append({**e, "shard": shard})
    return [{**e, "version": e["version"] + 1} for e in kept]


def slot_rows(df: DataFrame, keys: Sequence[str], size, slots: int = SLOTS) -> DataFrame:
    """``df``'s rows as structs ``_row``, with ``_slot``, ``_size`` and ``_at``, the position inside the slot.

    Rows are numbered per input partition and slot, and partition counts give
    the offsets, so a hot slot is not gathered in one task.
    """
    placed = stored(df.select(
        F.struct(*columns(df, df.columns)).alias("_row"),
        F.pmod(F.xxhash64(*columns(df, list(keys))), F.lit(slots)).cast("int").alias("_slot"), size.alias("_size"),
        F.monotonically_increasing_id().alias("_id")).withColumn("_task", F.shiftright("_id", 33)), "slots")
    counts = placed.groupBy("_slot", "_task").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_slot").orderBy("_task")) - F.col("_n")
    offsets = counts.select("_slot", "_task", before.alias("_before"))
    local = F.row_number().over(Window.partitionBy("_slot", "_task").orderBy("_id")) - 1
    return placed.withColumn("_local", local).join(offsets, ["_slot", "_task"]).withColumn(
        "_at", F.col("_before") + F.col("_local")).drop("_before", "_local", "_task", "_id")


def assign_shards(df: DataFrame, keys: Sequence[str], size, shards: int,
                  slot_map: list[dict] | None = None) -> tuple[DataFrame, DataFrame]:
    """(``df`` with ``shard``, ``position`` and ``virtual_slot``, the slot map).

    ``size`` gives a row's bytes. Shards get nearly equal bytes. ``position``
    numbers the rows of a shard from 0 without gaps. Without ``slot_map`` a new
    map is made; a map of the same data, rebalanced or not, is applied as it is.
    """
    spark = df.sparkSession
    rows = stored(slot_rows(df, keys, size), "placed")
    totals = [F.sum("_size").alias("bytes"), F.count(F.lit(1)).alias("rows")]
    if slot_map is None:
        slots = rows.groupBy(F.col("_slot").alias("slot")).agg(*totals).collect()
        parts = slot_parts(slots, shards)
    else:
        parts = list({(e["slot"], e["parts"]) for e in slot_map})
    # Thousands of slots, and at most 16 parts more for each shard.
    parts = F.broadcast(stored(spark.createDataFrame(parts, "_slot INT, _parts LONG"), "parts"))
    rows = rows.join(parts, "_slot").withColumn("_part", F.pmod("_at", "_parts"))
    if slot_map is None:
        slot_map = balance([r.asDict() for r in rows.groupBy(
            F.col("_slot").alias("slot"), F.col("_part").alias("part"), F.col("_parts").alias("parts")).agg(
            *totals).collect()], shards)
    order = ["version", "slot", "part", "parts", "bytes", "rows", "shard"]
    table = stored(spark.createDataFrame([tuple(e[c] for c in order) for e in slot_map], MAP_SCHEMA), "slot-map")
    first = F.sum("rows").over(Window.partitionBy("shard").orderBy("slot", "part")) - F.col("rows")
    lookup = table.select(F.struct("slot", "part", "shard", first.alias("first")).alias("_map"))
    found = rows.join(F.broadcast(lookup), (F.col("_slot") == F.col("_map.slot")) & (
        F.col("_part") == F.col("_map.part")))
    result = found.select(
        *[F.col("_row")[c].alias(c) for c in df.columns if c.lower() not in ("shard", "position", "virtual_slot")],
        F.col("_map.shard").alias("shard"),
        (F.col("_map.first") + F.floor(F.col("_at") / F.col("_parts"))).cast("long").alias("position"),
        F.col("_slot").alias("virtual_slot"))
    return result, table


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard of nearly equal bytes and its place there."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    placed, _ = assign_shards(docs, ["doc_id", "text_crc32"], F.col("size"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                         "virtual_slot")
