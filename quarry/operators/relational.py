"""Filters, joins, set operations, top-k and pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import store_table


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must break every tie), numbered 1..k.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: every task keeps only
    its own k best rows, so at most k rows per task cross the network.
    """
    best = df.orderBy(*order).limit(k)
    # The window runs over at most k rows left after the limit.
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def for_lookup(keys: DataFrame, most: int = 4_000_000) -> DataFrame:
    """Short ``keys`` to join many rows with: stored, and broadcast if there are at most ``most``.

    Spark plans a join from estimates, which can't tell that a filter leaves few
    keys, and would shuffle the other side. Once counted, they let its rows stay in place.
    """
    keys = store_table(keys, "lookup-keys")
    return F.broadcast(keys) if keys.count() <= most else keys


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL child key values with no parent row, with the number of child rows holding each.

    The child side is aggregated first (one row per key value), so a hot key is
    reduced map-side before the anti join.
    """
    counts = (child.filter(F.col(child_key).isNotNull())
              .groupBy(child_key).agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_key).alias(child_key)).filter(F.col(child_key).isNotNull())
    return counts.join(parents, child_key, "left_anti")


def set_operations(a: DataFrame, b: DataFrame, col: str) -> DataFrame:
    """Rows ('union' | 'intersect' | 'except', value) for two sets of one column."""
    a1 = a.select(col)
    b1 = b.select(col)
    return (a1.union(b1).distinct().select(F.lit("union").alias("operation"), col)
            .unionByName(a1.intersect(b1).select(F.lit("intersect").alias("operation"), col))
            .unionByName(a1.subtract(b1).select(F.lit("except").alias("operation"), col)))


def found_flags(keys: DataFrame, table: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Left join a batch of keys to a table, with a ``found`` flag and NULLs when absent."""
    t = table.select(key, *columns).withColumn("_found", F.lit(True))
    return (keys.join(t, key, "left")
            .select(key, F.coalesce("_found", F.lit(False)).alias("found"), *columns))


def join_by_position(left: DataFrame, left_order: Sequence[Column], right: DataFrame,
                     right_order: Sequence[Column], name: str = "position") -> DataFrame:
    """Align two tables row by row in their orders (``concat(axis=1)``); the shorter side is padded with NULL.

    Both sides get dense positions (range partitioning, no single-task window)
    and are full-outer joined on them.
    """
    from quarry.operators.ordinal import with_position
    lp = with_position(left, left_order, name)
    rp = with_position(right, right_order, name)
    return lp.join(rp, name, "full")
