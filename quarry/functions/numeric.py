"""Arithmetic helpers: Python-style floor division and modulo, safe division, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def floor_mod(a, b) -> Column:
    """Python ``a % b``: the result takes the sign of the divisor."""
    a, b = _c(a), _c(b)
    return ((a % b) + b) % b


def floor_div(a, b) -> Column:
    """Python ``a // b`` on integers: rounds toward negative infinity."""
    a, b = _c(a), _c(b)
    # ``div`` stays in BIGINT and rounds toward zero; a remainder of the other sign means one less.
    return F.call_function("div", a, b) - F.when((a % b != 0) & ((a < 0) != (b < 0)), 1).otherwise(0)


def safe_divide(a, b) -> Column:
    """``a / b`` that is NULL when ``b`` is NULL or zero, never an error."""
    return F.try_divide(_c(a), F.when(_c(b) != 0, _c(b)))


def round_half_up(col, scale: int = 2) -> Column:
    """Round half away from zero (SQL decimal rounding)."""
    return F.round(_c(col), scale)


def to_cents(col) -> Column:
    """Money to DECIMAL(18,2), half away from zero."""
    return F.round(_c(col).cast(DecimalType(38, 10)), 2).cast(DecimalType(18, 2))
