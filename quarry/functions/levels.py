"""Log-level normalisation and ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import strip_all

# Standard level names with their numeric severity (Python logging values).
LEVELS = {"DEBUG": 10, "INFO": 20, "WARNING": 30, "ERROR": 40, "CRITICAL": 50}
# Aliases folded onto a standard name.
ALIASES = {"WARN": "WARNING", "FATAL": "CRITICAL"}


def normalized_level(col: Column | str) -> Column:
    """Trimmed, upper-cased level with aliases folded; 'UNKNOWN' for anything else or NULL."""
    c = F.upper(strip_all(F.col(col) if isinstance(col, str) else col))
    for alias, name in ALIASES.items():
        c = F.when(c == alias, F.lit(name)).otherwise(c)
    return F.when(c.isin(*LEVELS), c).otherwise(F.lit("UNKNOWN"))


def level_rank(normalized: Column) -> Column:
    """Severity of a normalised level; NULL for UNKNOWN."""
    expr = None
    for name, value in LEVELS.items():
        expr = (F.when(normalized == name, F.lit(value)) if expr is None
                else expr.when(normalized == name, F.lit(value)))
    return expr
