import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_passes_on_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        path = f"{spark.conf.get('spark.checkpoint.dir')}/test-{name}"
        stage(spark, docs, odd).write.parquet(path)
        docs = spark.read.parquet(path)
        counts.append(docs.count())
        assert docs.columns == columns or name == "sharding"
    start, clean, single, own, mixed, sharded = counts
    assert start > clean > single > own > 0.6 * start and mixed == sharded > 0
    assert docs.columns == [*columns, "shard", "position", "virtual_slot"]
