"""Keyed batch changes: patch, replace, delete and id assignment.

A change is a function from (table, batch of requests) to a new DataFrame
written to a new location; the source table is never overwritten while it is
read. Requests for one key are applied in their arrival order. Instead of a
per-key window (which would gather a hot key's requests in one task), the
"last value in order" of each field is an aggregate, ``max_by(value, order)``,
that Spark combines map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordinal import with_position


def last_non_null(value: Column, order: Column) -> Column:
    """The value with the greatest ``order`` among rows where the value is not NULL."""
    present = value.isNotNull()
    return F.max_by(F.when(present, value), F.when(present, order))


def known_keys(requests: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Requests with ``_known`` telling whether the table has their key."""
    keys = table.select(F.col(key).alias("_tk")).withColumn("_known", F.lit(True))
    joined = requests.join(keys, requests[key] == keys["_tk"], "left").drop("_tk")
    return joined.withColumn("_known", F.coalesce("_known", F.lit(False)))


def patch_by_key(table: DataFrame, applied: DataFrame, key: str, fields: Sequence[str],
                 order: Column, count_name: str = "patches") -> DataFrame:
    """Apply PATCH semantics: for each field the last non-NULL value sent wins.

    ``applied`` holds only accepted requests for known keys. The result has one
    row per table row with the patched fields and the number of requests applied.
    """
    per_key = applied.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        *[last_non_null(F.col(f), order).alias(f"_new_{f}") for f in fields])
    out = table.join(per_key, key, "left")
    for f in fields:
        out = out.withColumn(f, F.coalesce(F.col(f"_new_{f}"), F.col(f)))
    return out.withColumn(count_name, F.coalesce(F.col(count_name), F.lit(0)).cast("int")).drop(
        *[f"_new_{f}" for f in fields])


def replace_by_key(table: DataFrame, applied: DataFrame, key: str, fields: Sequence[str],
                   order: Column, flag: str = "replaced") -> DataFrame:
    """Apply PUT semantics: the last accepted request overwrites every listed field."""
    last = F.max_by(F.struct(*[F.col(f) for f in fields]), order)
    per_key = applied.groupBy(key).agg(last.alias("_last"))
    out = table.join(per_key, key, "left")
    for f in fields:
        out = out.withColumn(f, F.when(F.col("_last").isNotNull(), F.col(f"_last.{f}")).otherwise(F.col(f)))
    return out.withColumn(flag, F.col("_last").isNotNull()).drop("_last")


def first_per_key(requests: DataFrame, key: str, order_cols: Sequence[str], id_col: str) -> DataFrame:
    """(key, id of the earliest request for the key) as an aggregate, not a window."""
    first = F.min(F.struct(*[F.col(c) for c in order_cols], F.col(id_col).alias("_id")))
    return requests.groupBy(key).agg(first["_id"].alias("_first_id"))


def assign_ids(rows: DataFrame, order: Sequence[Column], start: Column, step: int = 2,
               name: str = "emp_id") -> DataFrame:
    """Give the k-th row in ``order`` the id ``start + step*(k-1)`` (dense, no single-task window)."""
    numbered = with_position(rows, order, "_k")
    return numbered.withColumn(name, (start + F.lit(step) * (F.col("_k") - 1)).cast("long")).drop("_k")
