"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash. A source that must give 1.3 times its size
gives each document once, and those with a hash below a threshold once more.
The threshold comes from histograms: sizes are summed by source and hash
bucket, the budget falls into one bucket, and only that bucket is divided
further, until it holds a single hash. Nothing is sorted, and the documents
themselves are never moved: each row compares its hash with its source's
threshold.

Defined results: a null or empty text has size 0; a null source is a source of
its own, last in order; a source whose documents are all empty has target 0 and
gives nothing; rows equal in every hashed column share one decision; an empty
table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import columns, free_name, stored
from quarry.operators.ordinal import with_position
from quarry.sources.tables import read_table

HASH_BITS, LEVEL_BITS = 60, 12


def word_count(text: Column) -> Column:
    """Number of words between white space (blank, tab, line ends); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_hash(*cols: Column) -> Column:
    """A hash of 60 bits that depends on the values alone."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Per source: ``source_size`` and ``target``.

    The targets add up to the size of all documents and follow the weights,
    which repeat over the sources in order of their names. None exceeds
    ``most`` times its source; what a capped source leaves goes to the others
    by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = with_position(totals, [F.col("source").asc_nulls_last()], "place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    placed = stored(placed.select("source", "source_size", F.get(
        cycle, F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int")).alias("weight")), "sources")
    limit, capped, level = F.col("source_size") * most, 0, 0.0
    while True:
        over = limit <= F.col("weight") * level
        n, fixed, free, total = placed.agg(
            F.count_if(over), F.coalesce(F.sum(F.when(over, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0)),
            F.coalesce(F.sum("source_size"), F.lit(0))).first()
        if level and n == capped or not free:
            break
        capped, level = n, (total - fixed) / free
    return placed.select("source", "source_size", F.least(limit, F.col("weight") * level).alias("target"))


def hash_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``copies`` of every document, and one more below hash ``cut``.

    ``sizes`` has source, size and hash. One level of the histogram divides the
    boundary bucket of the level before into 4096.
    """
    spark = sizes.sparkSession
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.withColumn("copies", F.floor(ratio)).withColumn(
        "budget", F.col("target") - F.col("copies") * F.col("source_size"))
    rows = sizes.select("source", "size", "hash").filter("size > 0")
    edge = plan.filter("budget > 0").select("source", "budget", F.lit(0).cast("long").alias("bucket"))
    done, shift = None, HASH_BITS
    while shift > 0 and edge is not None:
        inside = rows.alias("r").join(edge.alias("e"), F.col("r.source").eqNullSafe(F.col("e.source")) & (
            F.shiftright("r.hash", shift) == F.col("e.bucket"))).select("r.source", "size", "hash", "budget")
        if shift < HASH_BITS:
            inside = rows = stored(inside, "boundary")
            rows = rows.drop("budget")
        shift -= LEVEL_BITS
        bars = inside.groupBy("source", "budget", F.shiftright("hash", shift).alias("bucket")).agg(
            F.sum("size").alias("bar"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        # At most 4096 bars a source.
        before = F.sum("bar").over(Window.partitionBy("source").orderBy("bucket")) - F.col("bar")
        found = stored(bars.withColumn("before", before).filter(
            "before < budget AND budget <= before + bar"), "bars")
        ends = found.filter("low = high").select("source", F.when(
            F.col("budget") - F.col("before") >= F.col("bar") / 2, F.col("high") + 1).otherwise(
            F.col("low")).alias("cut"))
        done = ends if done is None else done.unionByName(ends)
        edge = found.filter("low < high").select("source", (F.col("budget") - F.col("before")).alias("budget"),
                                                 "bucket")
        edge = None if edge.isEmpty() else edge
    cuts = done.select(F.col("source").alias("cut_source"), "cut")
    return stored(plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        "source", "source_size", "target", "copies", F.coalesce("cut", F.lit(0)).cast("long").alias("cut")),
        "thresholds")


def mix_sources(docs: DataFrame, keys: Sequence[str] = ("doc_id", "text"), weights: Sequence[float] = (1, 2, 3),
                most: float = 3.0, name: str = "mix") -> DataFrame:
    """``docs`` with the struct ``name``: size, source_size, target and copies.

    ``copies`` says how often the mix takes the document, 0 to ``most``. The
    hash is over ``keys``, so the mix is the same in every run.
    """
    row = F.struct(word_count(F.col("text")).alias("size"),
                   document_hash(*columns(docs, list(keys))).alias("hash")).alias("row")
    sizes = stored(docs.select("source", row).select("source", "row.*"), "sizes")
    plan = hash_thresholds(sizes, source_targets(sizes, weights, most))
    # One row per source: Spark broadcasts it when it is small, and splits a hot source otherwise.
    temporary, found = free_name(docs, "row"), free_name(docs, "plan")
    plan = plan.select(F.struct(*plan.columns).alias(found))
    mine = {c: F.col(found)[c] for c in ("source", "source_size", "target", "copies", "cut")}
    joined = docs.withColumn(temporary, row).join(
        plan, F.col("source").eqNullSafe(mine["source"]), "left")
    extra = (F.col(temporary)["hash"] < mine["cut"]).cast("long")
    return joined.select(*columns(docs, docs.columns), F.struct(
        F.col(temporary)["size"].alias("size"), mine["source_size"].alias("source_size"),
        mine["target"].alias("target"), (mine["copies"] + extra).alias("copies")).alias(name))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns."""
    name = free_name(docs, "mix")
    times = F.sequence(F.lit(1), F.col(name)["copies"].cast("int"))
    return mix_sources(docs, name=name, **options).filter(F.col(name)["copies"] > 0).withColumn(
        name, F.explode(times)).select(*columns(docs, docs.columns))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words the mix takes of it."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    m = F.col("mix")
    return mix_sources(docs).select(
        "doc_id", m["size"].alias("size"), m["source_size"].alias("source_size"), m["target"].alias("target"),
        (m["size"] * m["copies"]).alias("taken"))
