"""Hard negatives of anchor vectors, found through bounds along a spanning tree of the anchors.

For vectors a and b and any candidate x, the scores a.x and b.x differ by
``|a - b| * |x|`` at most. The anchors of a block form a minimum spanning tree.
Down the tree, a parent's scores plus and minus edge length times candidate norm
bound the child's scores, and only candidates whose bounds overlap the child's
window are scored again.

Two scans do the work. The first finds each anchor's best rows of its own
label, the positives; here the window begins at the least of the best scores so
far. The second finds, for each positive, the best rows of other labels whose
score lies between a share of the positive's score and that score.

Anchors go out in blocks of ``held`` vectors, so what is broadcast has a fixed
size; each block scans the rows once. A task returns only its best rows for each
anchor. Scores are exact integers.

Defined results: rows with a null label, a null or empty vector or any null or
non-finite component take no part. Vectors of unequal length are compared on the
positions that both have. Rows that repeat count one by one, also as anchors. No
rows, or no anchors, give no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import per_worker, stored
from quarry.sources.tables import read_table

FOUND = "anchor long, place int, score long, id long, row long"


def as_vectors(rows: DataFrame, id_column: str, vector: str, label: Column, scale: float = 256.0) -> DataFrame:
    """(row, id, label, vector) with whole components ``floor(scale * x)``, for rows that can take part."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
        F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return rows.filter(usable & label.isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"),
        label.cast("long").alias("label"), whole.alias("vector"))


def matrix(vectors: pa.ListArray, width: int, kind: type) -> np.ndarray:
    """One row for each vector, filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width).astype(kind)
    out = np.zeros((len(sizes), width), kind)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, parent, edge) of the minimum spanning tree; parents come before their children in ``order``."""
    points = points.astype(np.float64)
    n = len(points)
    parent, order = np.full(n, -1), np.zeros(n, int)
    nearest = np.sqrt(((points - points[0]) ** 2).sum(1))
    edge, left = np.zeros(n), np.ones(n, bool)
    left[0] = False
    parent[1:] = 0
    for k in range(1, n):
        at = int(np.argmin(np.where(left, nearest, np.inf)))
        order[k], edge[at], left[at] = at, nearest[at], False
        away = np.sqrt(((points - points[at]) ** 2).sum(1))
        closer = left & (away < nearest)
        nearest[closer], parent[closer] = away[closer], at
    return order, parent, edge


class Anchors:
    """A block of anchors in trees of up to ``size``, and the scan of candidates against them."""

    def __init__(self, rows: list, width: int, kind: type, size: int = 512):
        self.width, self.kind = width, kind
        self.row = np.array([r.row for r in rows])
        self.label = np.array([r.label for r in rows])
        self.points = np.zeros((len(rows), width), kind)
        for i, r in enumerate(rows):
            self.points[i, :len(r.vector)] = r.vector
        self.positives = [r.positives for r in rows]
        self.trees = [(first, *spanning_tree(self.points[first:first + size])) for first in range(0, len(rows), size)]

    def scores(self, block: np.ndarray, low, high) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per anchor: the candidates whose bounds overlap ``low(anchor)`` to ``high(anchor)``, with their scores."""
        norm = np.sqrt((block.astype(np.float64) ** 2).sum(1))
        for first, order, parent, edge in self.trees:
            middle = np.zeros((len(order), len(block)))
            reach = np.zeros((len(order), len(block)))
            for at in order:
                anchor = first + int(at)
                if parent[at] < 0:
                    near = np.arange(len(block))
                else:
                    middle[at] = middle[parent[at]]
                    # A little more than the bound, as roots and products are rounded.
                    reach[at] = reach[parent[at]] + edge[at] * norm * (1 + 1e-9) + 1e-3
                    near = np.flatnonzero((middle[at] + reach[at] >= low(anchor)) & (middle[at] - reach[at] <= high(anchor)))
                exact = block[near] @ self.points[anchor]
                middle[at, near], reach[at, near] = exact, np.abs(exact) * 1e-15
                yield anchor, near, exact


def best(score: np.ndarray, ident: np.ndarray, row: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The ``most`` highest scores, ties by id and then by row."""
    if len(score) > most:
        keep = score >= np.partition(score, len(score) - most)[len(score) - most]
        score, ident, row = score[keep], ident[keep], row[keep]
    first = np.lexsort((row, ident, -score))[:most]
    return score[first], ident[first], row[first]


def scan(batches: Iterator[pa.RecordBatch], anchors: Anchors, most: int, share: tuple[int, int] | None,
         rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """A task's best candidates of each anchor (``share`` None), or of each of its positives."""
    found: dict[tuple[int, int], tuple[np.ndarray, ...]] = {}
    ends = np.full(len(anchors.row), -np.inf)
    windows = [[(-(-share[0] * p // share[1]), p) for p in ps] if share else [] for ps in anchors.positives]
    windows = [[(a, b, i) for i, (a, b) in enumerate(w) if a <= b] for w in windows]
    lowest = [min((a for a, _, _ in w), default=np.inf) for w in windows]
    highest = [max((b for _, b, _ in w), default=-np.inf) for w in windows]

    def keep(anchor, place, score, ident, row):
        if len(score):
            old = found.get((anchor, place))
            if old:
                score, ident, row = (np.concatenate(p) for p in zip(old, (score, ident, row)))
            found[anchor, place] = best(score, ident, row, most)

    for batch in batches:
        for part in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):
            row, ident, label = (part.column(c).to_numpy() for c in ("row", "id", "label"))
            block = matrix(part.column("vector"), anchors.width, anchors.kind)
            if share:
                for anchor, near, score in anchors.scores(block, lowest.__getitem__, highest.__getitem__):
                    other = label[near] != anchors.label[anchor]
                    for low, high, place in windows[anchor]:
                        fits = other & (score >= low) & (score <= high)
                        keep(anchor, place, score[fits], ident[near[fits]], row[near[fits]])
            else:
                for anchor, near, score in anchors.scores(block, ends.__getitem__, lambda _: np.inf):
                    fits = (label[near] == anchors.label[anchor]) & (row[near] != anchors.row[anchor]) & (
                        score >= ends[anchor])
                    keep(anchor, 0, score[fits], ident[near[fits]], row[near[fits]])
                    held = found.get((anchor, 0))
                    if held and len(held[0]) == most:
                        ends[anchor] = np.nextafter(float(held[0][-1]), -np.inf)
    for (anchor, place), (score, ident, row) in found.items():
        n = len(score)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, anchors.row[anchor])), pa.array(np.full(n, place, np.int32)),
             pa.array(score.astype(np.int64)), pa.array(ident), pa.array(row)], ["anchor", "place", "score", "id", "row"])


def anchor_blocks(anchors: DataFrame, held: int) -> Iterator[list]:
    """The anchors in blocks of about ``held`` rows, one after another."""
    blocks = max(1, -(-anchors.count() // held))
    for i in range(blocks):
        rows = anchors.filter(F.pmod(F.xxhash64("row"), F.lit(blocks)) == i).collect()
        if rows:
            yield rows


def best_rows(vectors: DataFrame, anchors: DataFrame, most: int, share: tuple[int, int] | None, held: int) -> DataFrame:
    """(anchor, place, score, id, row, rank): the best rows of each anchor or of each of its positives."""
    spark = vectors.sparkSession
    size = vectors.agg(F.max(F.size("vector")).alias("width"), F.max(F.aggregate(
        "vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("square")).first()
    if (size.square or 0) >= 2 ** 62:
        raise ValueError("the scores of these vectors exceed 64-bit integers")
    # Below 2 ** 53 doubles hold every partial sum exactly.
    kind = np.float64 if (size.square or 0) < 2 ** 53 else np.int64
    parts = []
    for rows in anchor_blocks(anchors, held):
        sent = spark.sparkContext.broadcast((rows, size.width))

        def run(batches, sent=sent):
            yield from scan(batches, per_worker(sent, lambda v: Anchors(v[0], v[1], kind)), most, share)
        parts.append(stored(vectors.mapInArrow(run, FOUND), "found"))
    found = parts[0] if parts else spark.createDataFrame([], FOUND)
    for part in parts[1:]:
        found = found.unionByName(part)
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   share: tuple[int, int] = (80, 100), held: int = 1 << 15) -> DataFrame:
    """Per anchor and positive the best rows of other labels scoring ``share`` to all of the positive's score.

    ``vectors`` comes from ``as_vectors``. Columns: anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score.
    """
    vectors = stored(vectors, "vectors")
    anchors = vectors.filter(is_anchor)
    plain = anchors.withColumn("positives", F.array().cast("array<long>"))
    near = stored(best_rows(vectors, plain, positives, None, held), "positives")
    listed = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("p"))
    windows = anchors.join(listed.select(F.col("anchor").alias("row"), F.col("p.score").alias("positives")), "row")
    far = best_rows(vectors, windows, negatives, share, held)
    pairs = near.select("anchor", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    names = anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    return far.join(pairs, ["anchor", "place"]).join(names, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh label counts as the next one."""
    rows = read_table(spark, sf_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(as_vectors(rows, "vec_id", "embedding", label), F.col("id") % 100 == 0)
