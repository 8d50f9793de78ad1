"""From raw documents to training shards, one stage after another.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. Its result is
written as Parquet in the shared checkpoint folder and read again as the next
stage's docs. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontaminate import decontaminate
from quarry.llm.mixing import mixed_documents
from quarry.llm.sharding import assign_shards
from quarry.llm.simhash import one_per_group
from quarry.llm.storage import stored
from quarry.llm.toxicity import train_severity, without_toxic
from quarry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model doesn't find toxic; it learns from the labelled ones among all documents."""
    model = train_severity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_per_group(docs, width=4, distance=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), width=10)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the weighted mix of sources takes it."""
    return mixed_documents(docs, weights=(1, 2, 3), most=3.0)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard of nearly equal bytes and their position there."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    return assign_shards(docs, ["doc_id", "text"], size, shards=24)[0]


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_by_source),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
