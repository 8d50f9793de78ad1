"""User functions in Python, for logic that has no native Spark form.

``map_rows`` and ``fold_groups`` move data through Arrow in batches: ``map_rows`` applies a
vectorised function per batch (``mapInPandas``) and ``fold_groups`` runs a
sequential fold per key (``applyInPandas``). A fold sees one whole group, so
each group must fit in one task's memory; prefer a native aggregate whenever
the fold has one.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of rows as a pandas DataFrame."""
    def run(batches):
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)


def keep_rows(df: DataFrame, predicate: Callable[[pd.DataFrame], pd.Series]) -> DataFrame:
    """Keep rows for which the vectorised ``predicate`` is true."""
    def run(batches):
        for batch in batches:
            yield batch[predicate(batch).fillna(False).astype(bool)]
    return df.mapInPandas(run, df.schema)


def fold_groups(df: DataFrame, key: str, order: Sequence[str], value: str,
                step: Callable[[float, float], float], out: str = "folded",
                count: str | None = None, init: float | None = None) -> DataFrame:
    """Per ``key``: fold ``value`` in ``order`` with ``step(acc, x)``.

    The accumulator starts at ``init`` or, when ``init`` is None, at the first
    value. Returns one row per key with the final accumulator (and the number
    of values when ``count`` is given).
    """
    key_type = dict(df.dtypes)[key]
    fields = [f"{key} {key_type}", f"{out} double"] + ([f"{count} long"] if count else [])

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(order), kind="mergesort")
        xs = pdf[value].astype(float).tolist()
        acc = init
        for i, x in enumerate(xs):
            acc = x if (i == 0 and init is None) else step(acc, x)
        row = {key: [pdf[key].iloc[0]], out: [acc]}
        if count:
            row[count] = [len(xs)]
        return pd.DataFrame(row)

    cols = list(dict.fromkeys([key, *order, value]))
    return df.select(*[F.col(c) for c in cols]).groupBy(key).applyInPandas(fold, ", ".join(fields))


class Fold(NamedTuple):
    """A user's fold of ordered values. ``merge`` joins the states of two neighbouring stretches."""

    start: Any
    step: Callable[[Any, float], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    result: str


def _rise(state, price: float):
    """First and last price, number of prices, and the longest rises at the start, at the end and anywhere."""
    one = (price, price, 1, 1, 1, 1)
    return one if state is None else _joined_rises(state, one)


def _joined_rises(a, b):
    if a is None or b is None:
        return a or b
    rises = b[0] > a[1]
    return (a[0], b[1], a[2] + b[2], a[3] + b[3] if rises and a[3] == a[2] else a[3],
            b[4] + a[4] if rises and b[4] == b[2] else b[4], max(a[5], b[5], a[4] + b[3] if rises else 0))


# Logarithms keep a product of any number of values within range.
GEOMETRIC_MEAN = Fold((0.0, 0), lambda s, x: (s[0] + math.log(x), s[1] + 1), lambda a, b: (a[0] + b[0], a[1] + b[1]),
                      lambda s: math.exp(s[0] / s[1]), "double")
LONGEST_RISE = Fold(None, _rise, _joined_rises, lambda s: s[5], "long")


def fold_ordered(df: DataFrame, key: str, order: Sequence[str], value: str, folds: dict[str, Fold],
                 count: str = "values") -> DataFrame:
    """Per ``key`` its number of values and each fold of ``value`` in ``order``.

    Rows are dealt by ranges of key and order, so a key with most of the rows is
    folded by several tasks, stretch by stretch. Only the states of the stretches
    come together, one per task and key.
    """
    steps, starts = [f.step for f in folds.values()], [f.start for f in folds.values()]
    merges, finishes = [f.merge for f in folds.values()], [f.finish for f in folds.values()]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.select(key, *order, value).repartitionByRange(tasks, key, *order).sortWithinPartitions(key, *order)

    def run(batches):
        at, n, states, part = None, 0, list(starts), 0
        for batch in batches:
            done = []
            for k, x, part in zip(batch[key].tolist(), batch["x"].tolist(), batch["part"].tolist()):
                if n and k != at:
                    done.append((at, part, n, pickle.dumps(states)))
                    n, states = 0, list(starts)
                at, n = k, n + 1
                states = [step(s, x) for step, s in zip(steps, states)]
            yield pd.DataFrame(done, columns=[key, "part", "n", "state"])
        if n:
            yield pd.DataFrame([(at, part, n, pickle.dumps(states))], columns=[key, "part", "n", "state"])

    def finished(stretches):
        states = [pickle.loads(s["state"]) for s in stretches]
        whole = states[0]
        for later in states[1:]:
            whole = [merge(a, b) for merge, a, b in zip(merges, whole, later)]
        return tuple(finish(s) for finish, s in zip(finishes, whole))

    stretches = ranged.select(key, F.col(value).cast("double").alias("x"), F.spark_partition_id().alias("part")).mapInPandas(
        run, f"{key} {dict(df.dtypes)[key]}, part int, n long, state binary")
    result = F.udf(finished, ", ".join(f"{name} {f.result}" for name, f in folds.items()), useArrow=False)
    return stretches.groupBy(key).agg(
        F.sum("n").alias(count), F.sort_array(F.collect_list(F.struct("part", "state"))).alias("s")).select(
        key, count, result("s").alias("r")).select(key, count, "r.*")
