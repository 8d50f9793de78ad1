"""Row predicates and labels with Python truthiness and ``match``-style lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, MapType, NumericType, StringType


def truthy(df: DataFrame, col: str) -> Column:
    """Python truthiness of a column, chosen from its type: 0, '', empty containers, NULL, False are false."""
    t = df.schema[col].dataType
    c = F.col(col)
    if isinstance(t, BooleanType):
        test = c
    elif isinstance(t, NumericType):
        test = c != 0
    elif isinstance(t, StringType):
        test = F.length(c) > 0
    elif isinstance(t, (ArrayType, MapType)):
        test = F.size(c) > 0
    else:
        test = c.isNotNull()
    return F.coalesce(test, F.lit(False))


def lookup_label(col: Column | str, cases: Mapping[str, Sequence], default: str) -> Column:
    """First label whose alternatives contain the value (``match`` with ``case a | b``), else ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for label, alternatives in cases.items():
        cond = c.isin(*alternatives)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def linspace(spark, start: float, stop: float, num: int, name: str = "value") -> DataFrame:
    """``np.linspace(start, stop, num)`` as a one-column DataFrame (both ends included)."""
    step = (stop - start) / (num - 1) if num > 1 else 0.0
    return spark.range(num).select((F.lit(start) + F.col("id") * F.lit(step)).alias(name))


def arange(spark, start: int, stop: int, step: int = 1, name: str = "value") -> DataFrame:
    """``np.arange(start, stop, step)``: ``stop`` excluded."""
    return spark.range(start, stop, step).withColumnRenamed("id", name)
