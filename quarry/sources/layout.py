"""Physical layout of written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordinal import with_running_total
from quarry.operators.relational import for_lookup
from quarry.session import store_table


def write_clustered(df: DataFrame, path: str, key: str, files: int | None = None,
                    mode: str = "errorifexists", most: int = 1_000_000) -> None:
    """Write ``df`` range-partitioned and sorted by ``key``.

    Every key value lands in exactly one file, files cover disjoint key
    ranges, and rows are sorted within each file, so Parquet min/max
    statistics let a reader of one key skip all other files. ``files``
    defaults to the session's shuffle partition count, or more, so that a file
    has about ``most`` rows or fewer.

    A key with more rows than that gets a file of its own. Its rows need no
    sorting and stream into the file, so no task holds them in memory.
    """
    counts = store_table(df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows")), "key-rows")
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    n = files or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // most))
    share = max(-(-total // n), 1)
    large = [r["_key"] for r in counts.filter(
        F.col("_key").isNotNull() & (F.col("_rows") > max(most, share))).collect()]
    if not large:
        (df.repartitionByRange(n, key).sortWithinPartitions(key)
         .write.mode(mode).option("maxRecordsPerFile", 0).parquet(path))
        return
    # A large key spans more than one share, so keys before and after it never meet in a file.
    begin = F.col("_end") - F.col("_rows")
    places = with_running_total(counts, [F.col("_key")], "_rows", "_end").select(
        "_key", F.floor(begin / share).cast("int").alias("_file"))
    rows = df.filter(~F.coalesce(F.col(key).isin(large), F.lit(False)))
    placed = rows.join(for_lookup(places), F.col(key).eqNullSafe(F.col("_key")))
    (placed.repartitionById(n, "_file").sortWithinPartitions(key).select(*df.columns)
     .write.mode(mode).option("maxRecordsPerFile", 0).parquet(path))
    file = F.array_position(F.array(*[F.lit(k) for k in large]), F.col(key)).cast("int") - 1
    (df.filter(F.col(key).isin(large)).repartitionById(len(large), file)
     .write.mode("append").option("maxRecordsPerFile", 0).parquet(path))


def read_key(spark, path: str, key: str, value) -> DataFrame:
    """Rows of a clustered table with ``key == value``.

    The equality reaches the Parquet scan as a pushed filter; with the
    clustered layout, row-group min/max statistics let the reader skip every
    file whose key range excludes the value.
    """
    return spark.read.parquet(path).filter(F.col(key) == value)
