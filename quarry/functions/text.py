"""String helpers with Python-like semantics where Spark's built-ins differ."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by Python's str.strip(): ASCII blanks and separators plus Unicode spaces.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
              "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def strip_all(col: Column | str) -> Column:
    """Remove leading and trailing white space of every kind (tabs and Unicode spaces too)."""
    return F.btrim(_c(col), F.lit(WHITESPACE))


def title_words(col: Column | str) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    Unlike ``initcap`` a new word starts after any non-letter, so ``slo-mo``
    becomes ``Slo-Mo`` and ``o'neil`` becomes ``O'Neil``.
    """
    c = _c(col)
    pieces = F.split(c, r"(?<=\P{L})(?=\p{L})")
    titled = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.when(c.isNotNull(), F.array_join(titled, ""))


def split_first(col: Column | str, sep: str = " ") -> tuple[Column, Column]:
    """(text before the first ``sep``, text after it or NULL when absent)."""
    c = _c(col)
    pos = F.instr(c, sep)
    first = F.when(pos > 0, F.substring(c, F.lit(1), pos - 1)).otherwise(c)
    rest = F.when(pos > 0, F.substring(c, pos + len(sep), 1 << 30))
    return first, rest
