"""Near-duplicate detection by SimHash fingerprints and pigeonring filtering.

Two fingerprints are linked at ``distance`` or fewer differing bits. Cut a
fingerprint into distance + 1 segments, laid on a ring. If two fingerprints
differ in ``distance`` bits at most, then from some segment on *every* chain of
consecutive segments stays within its share of the budget: no difference in
the first, and at most ``floor(l * distance / (distance + 1))`` in the first l.

That gives the index. From each start the first segment is equal, and the next
two hold at most ``budget`` differences; cut these two into budget + 2 parts and
two parts are equal. A bucket therefore joins fingerprints that agree in the
first segment and in two such parts. In a bucket the chain budgets prune the
candidates before all 64 bits are compared.

A bucket of many near copies isn't expanded into pairs: its fingerprints are
dealt into blocks, each pair of blocks is searched by one task, and only the
links of a spanning forest leave it. Components lose nothing by that.

Defined results: a text without words has fingerprint 0 and is linked like any
other; equal fingerprints are always linked; a null id never becomes the
component's id unless all ids in it are null.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.components import component_roots
from quarry.llm.storage import columns, free_name, stored
from quarry.sources.tables import read_table

BITS = 64
LINKS = T.ArrayType(T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())]))


def fingerprint(text: str | None, width: int = 4, chunk: int = 1 << 16) -> int:
    """The SimHash of a text over its word shingles, as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()  # white space and A-Z of ASCII only
    if not words:
        return 0
    joined, size = b" ".join(words), min(width, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for i in range(0, len(starts), chunk):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[i:i + chunk], ends[i:i + chunk])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def _mask(first: int, stop: int) -> int:
    """Bits first to stop - 1 of the ring, as an unsigned integer."""
    return sum(1 << (b % BITS) for b in range(first, stop))


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def ring(distance: int) -> list[tuple[list[int], list[tuple[int, int]]]]:
    """Per start on the ring: the masks of its buckets, and (mask, most differences) of its chains."""
    n = distance + 1
    edge = [BITS * i // n for i in range(n)]
    edge += [BITS + e for e in edge] + [2 * BITS]
    starts = []
    for i in range(n):
        chains = [(_mask(edge[i], edge[i + k]), k * distance // n) for k in range(1, n + 1)]
        reach = min(3, n)
        parts = chains[reach - 1][1] + 2
        span = edge[i + reach] - edge[i + 1]
        cut = [edge[i + 1] + span * p // parts for p in range(parts + 1)]
        buckets = [_mask(edge[i], edge[i + 1]) | _mask(cut[p], cut[p + 1]) | _mask(cut[q], cut[q + 1])
                   for p, q in combinations(range(parts), 2)]
        starts.append((buckets, chains))
    return starts


def spanning_links(prints: list[int], chains: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Links that connect whatever the chain budgets connect among ``prints``, without all pairs."""
    rest = np.unique(np.array(prints, np.int64)).view(np.uint64)
    found, queue = [], []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        at = queue.pop()
        differ = rest ^ at
        near = np.arange(len(rest))
        for mask, most in chains:
            near = near[np.bitwise_count(differ[near] & np.uint64(mask)) <= most]
        if len(near):
            reached = rest[near]
            found += [(int(at.view(np.int64)), x) for x in reached.view(np.int64).tolist()]
            queue += list(reached)
            rest = np.delete(rest, near)
    return found


def near_links(prints: DataFrame, distance: int = 4, block: int = 1024) -> DataFrame:
    """(a, b) links among distinct fingerprints, column ``print``, that connect all within ``distance`` bits."""
    starts = ring(distance)
    masks = [(m, chains) for buckets, chains in starts for m in buckets]
    keys = F.array(*[F.struct(F.lit(k).alias("k"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("part"))
                     for k, (m, _) in enumerate(masks)])
    keyed = prints.select("print", F.explode(keys).alias("key")).select("key.*", "print")
    buckets = stored(keyed.groupBy("k", "part").agg(
        F.count(F.lit(1)).alias("n"), F.min("print").alias("a"), F.max("print").alias("b")).filter("n > 1"), "buckets")
    # Most buckets hold two fingerprints by chance: their ends are the pair.
    differ = F.col("a").bitwiseXOR(F.col("b"))
    per_start = len(masks) // len(starts)
    within = F.lit(False)
    for i, (_, chains) in enumerate(starts):
        fits = F.floor(F.col("k") / per_start) == i
        for mask, most in chains:
            fits = fits & (F.bit_count(differ.bitwiseAND(F.lit(_signed(mask)))) <= most)
        within = within | fits
    pairs = buckets.filter("n = 2").filter(within).select("a", "b")
    # Larger ones are searched block against block; nearly all have one block.
    busy = buckets.filter("n > 2").select("k", "part", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    dealt = keyed.join(busy, ["k", "part"]).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = dealt.groupBy("k", "part", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.collect_list("print").alias("prints"))
    search = F.udf(lambda k, prints: spanning_links(prints, masks[k][1]), LINKS, useArrow=False)
    found = groups.select(F.explode(search("k", "prints")).alias("e")).select("e.*")
    return pairs.unionByName(found).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", width: int = 4,
                    distance: int = 4, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (the id by default) with ``fingerprint``, ``component`` and ``component_id``.

    ``fingerprint`` is a signed long. ``component`` is the least fingerprint
    that links reach from the row, and ``component_id`` the least id.
    """
    keep = keep or [id_column]
    sign = F.udf(lambda t: fingerprint(t, width), T.LongType(), useArrow=False)
    rows = stored(docs.select(F.struct(*columns(docs, keep)).alias("row"), F.col(id_column).alias("id"),
                              sign(text).alias("print")), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("least")), "prints")
    roots = component_roots(near_links(prints.select("print"), distance))
    member = prints.join(roots.select(F.col("node").alias("print"), "root"), "print", "left")
    member = stored(member.withColumn("root", F.coalesce("root", "print")), "members")
    linked = member.groupBy("root").agg(F.min("least").alias("component_id"))
    names = member.join(linked, "root").select("print", "root", "component_id")
    return rows.join(names, "print").select(
        "row.*", F.col("print").alias("fingerprint"), F.col("root").alias("component"), "component_id")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate component."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """The documents without near duplicates: one row of each component stays, that of the least id.

    Rows get a number that is stored with them, so of rows equal in every
    column exactly one stays.
    """
    number = free_name(docs, "row_number")
    numbered = stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(numbered, keep=["doc_id", number], width=width, distance=distance)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", number)
    first = groups.groupBy("component").agg(F.min(order)[number].alias(number))
    return numbered.join(first.select(number), number, "left_semi").select(*columns(docs, docs.columns))
