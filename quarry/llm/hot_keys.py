"""Joins of many rows with one row for each key, when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], most: int = 2000) -> DataFrame:
    """``rows`` with the columns of their group; rows without one drop out.

    ``groups`` has one row for each key and the key's number of rows as ``n``.
    Keys with more than one in ``most`` of all those rows are fewer than ``most``.
    They are broadcast, so their rows stay where they are; the other keys are
    small and joined by a shuffle.
    """
    groups = stored(groups, "groups")
    total, keys_found = groups.agg(F.sum("n"), F.count(F.lit(1))).first()
    is_hot = F.col("n") * most > (total or 0)
    hot = stored(groups.filter(is_hot), "hot_groups")
    found = rows.join(F.broadcast(hot), keys)
    if hot.count() == keys_found:
        return found
    others = rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti").join(groups.filter(~is_hot), keys)
    return found.unionByName(others)
