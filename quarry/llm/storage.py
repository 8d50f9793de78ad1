"""Intermediate tables in the shared checkpoint folder, and column names that clash with nothing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import store_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: later steps, and tasks re-run after an executor is
    lost, read the same rows from storage that every executor reaches.
    """
    return store_table(df, name)


def hashed_share(df: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, or all if there are fewer: those whose unique ``key`` has a small hash.

    A filter does it, so no task has to merge the rows of all others.
    """
    bits = 40
    limit = (size << bits) // max(df.count(), 1)
    return df.filter(F.shiftrightunsigned(F.xxhash64(key), 64 - bits) < limit)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores before it when ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def quoted(name: str) -> str:
    """A column name as an identifier, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def columns(df: DataFrame, names: list[str]) -> list:
    return [F.col(quoted(c)) for c in names]


def per_worker(held, make: Callable):
    """``make(held.value)`` of a broadcast, built once per Python worker and kept beside it."""
    if not hasattr(held, "made"):
        held.made = make(held.value)
    return held.made
