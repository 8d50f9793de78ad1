import collections

import pytest
from pyspark.sql import functions as F

from quarry.llm.sharding import assign_shards, document_shards, rebalance


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i % 3 else 7, "x" * (i * 37 % 900), "s") for i in range(6000)]  # a third have one key
    rows += [(None, None, "s"), (1, "", None), (1, "", None)]
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, shard STRING").withColumn(
        "_size", F.lit("kept")).withColumn("a.b", F.lit(1)).repartition(5)


def size():
    return F.coalesce(F.octet_length("text"), F.lit(0)) + 8


def test_bytes_are_near_equal_and_positions_gapless(docs):
    out, _ = assign_shards(docs, ["doc_id"], size(), 6)
    held, places, n = collections.Counter(), collections.defaultdict(list), 0
    for r in out.collect():
        held[r.shard] += len(r.text or "") + 8
        places[r.shard].append(r.position)
        n += 1
    assert out.columns == ["doc_id", "text", "_size", "a.b", "shard", "position", "virtual_slot"]
    assert out.filter("_size = 'kept'").count() == n
    assert n == 6003 and set(held) == set(range(6))
    assert max(held.values()) - min(held.values()) < 0.02 * sum(held.values()) / 6
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_more_shards_move_few_rows(docs):
    _, table = assign_shards(docs, ["doc_id"], size(), 6)
    old = [r.asDict() for r in table.collect()]
    new = rebalance(old, 7)
    assert {e["version"] for e in new} == {2}
    was = {(e["slot"], e["part"]): e["shard"] for e in old}
    moved = sum(e["bytes"] for e in new if was[e["slot"], e["part"]] != e["shard"])
    total = sum(e["bytes"] for e in new)
    assert moved < 1.2 * total / 7 + 20_000
    held = collections.Counter()
    for e in new:
        held[e["shard"]] += e["bytes"]
    assert max(held.values()) - min(held.values()) < 0.05 * total / 7
    out, _ = assign_shards(docs, ["doc_id"], size(), 7, new)
    assert out.count() == 6003 and out.select("shard").distinct().count() == 7
    fewer = rebalance(new, 3)
    assert {e["shard"] for e in fewer} == {0, 1, 2}


def test_empty_table(docs):
    out, _ = assign_shards(docs.limit(0), ["doc_id"], size(), 6)
    assert out.count() == 0


def test_document_query(spark, odd):
    out = document_shards(spark, odd, 5).collect()
    assert len(out) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert {r.shard for r in out} == set(range(5))
