"""Pivot, unpivot, margins, transposition and table equality."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def safe_name(value: str) -> str:
    """Column name for a pivot value: anything but ASCII letters, digits and '_' becomes '_'."""
    return re.sub(r"[^A-Za-z0-9_]", "_", value)


def distinct_values(df: DataFrame, col: str) -> list:
    """Sorted distinct non-NULL values of one column: the column names of a pivot."""
    return [r[0] for r in df.select(col).filter(F.col(col).isNotNull()).distinct().orderBy(col).collect()]


def pivot_sum(df: DataFrame, index: str | Sequence[str], column: str, value: str, values: Sequence,
              names: Sequence[str] | None = None, fill=0) -> DataFrame:
    """Wide table: one row per ``index`` (one or more columns), one column per pivot value, cells summed."""
    names = list(names or [str(v) for v in values])
    keys = [index] if isinstance(index, str) else list(index)
    wide = df.groupBy(*keys).pivot(column, list(values)).agg(F.sum(value))
    renamed = wide.select(*keys, *[F.col(f"`{v}`").alias(n) for v, n in zip(
        [str(v) for v in values], names)])
    if fill is not None:
        renamed = renamed.fillna(fill, subset=names)
    return renamed


def unpivot(df: DataFrame, ids: Sequence[str], values: Sequence[str], var: str = "variable",
            val: str = "value", dropna: bool = False) -> DataFrame:
    """Wide to long; NULL cells are kept unless ``dropna``."""
    long = df.unpivot(list(ids), list(values), var, val)
    return long.filter(F.col(val).isNotNull()) if dropna else long


def tables_equal(a: DataFrame, b: DataFrame) -> Column:
    """Scalar: same column names and types, and the same multiset of rows."""
    if [(f.name, f.dataType) for f in a.schema.fields] != [(f.name, f.dataType) for f in b.schema.fields]:
        return F.lit(False)
    ab = a.exceptAll(b).limit(1).agg(F.count(F.lit(1))).scalar()
    ba = b.exceptAll(a).limit(1).agg(F.count(F.lit(1))).scalar()
    return (ab == 0) & (ba == 0)


def strict_pivot(df: DataFrame, index: str, column: str, value: str, values: Sequence[str]) -> DataFrame:
    """Pivot where every (index, column) cell holds at most one row; a repeat raises an error."""
    counted = df.groupBy(index, column).agg(F.count(F.lit(1)).alias("_n"), F.first(value).alias("_v"))
    # The check filters rows, so it also runs when the result's value columns are not read.
    checked = counted.filter(F.when(F.col("_n") > 1, F.raise_error(F.concat(
        F.lit("repeated pivot cell: "), F.coalesce(F.col(index).cast("string"), F.lit("NULL")), F.lit(" / "),
        F.coalesce(F.col(column).cast("string"), F.lit("NULL")))).cast("boolean")).otherwise(F.lit(True)))
    wide = checked.groupBy(index).pivot(column, list(values)).agg(F.first("_v"))
    return wide.select(index, *[F.col(f"`{v}`").alias(v) for v in values])
