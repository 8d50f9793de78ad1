"""Dense row positions without funnelling a table through one task.

A global ``row_number()`` over an unpartitioned window sends every row to one
task. Instead the rows are range-partitioned on the order keys and sorted
within partitions; each row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, offset in the
lower 33), and a small table of per-partition counts turns that into a global
position. The order keys must be unique, so the numbering is deterministic.
The numbered rows are checkpointed to the shared checkpoint folder so that the
counts and the rows they offset come from one materialisation, also when a
task is re-run after an executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (unique keys required)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    checkpoint_root(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over this table is tiny.
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (ordered.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
            .drop("_mid", "_part", "_local", "_offset"))


def with_running_total(df: DataFrame, order: Sequence[Column], weight: str, name: str = "running",
                       partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over all rows up to and including this one in ``order``.

    Rows are range-partitioned on the (unique) order keys; each range
    partition computes its own running sum, and a per-partition total table
    (one row per partition) supplies the offsets. No task sees more than its
    own key range.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id()))
    local = F.sum(weight).over(Window.partitionBy("_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    checkpoint_root(df.sparkSession)
    ranged = ranged.withColumn("_local", local).checkpoint(eager=True)
    totals = ranged.groupBy("_part").agg(F.sum(weight).alias("_t"))
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_t").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (ranged.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset"))
