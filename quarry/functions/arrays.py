"""Array and map columns with Python list and dict semantics.

Spark arrays are 1-based in ``slice``/``element_at`` and some built-ins differ
from Python (``array_remove`` drops every match, ``arrays_zip`` pads,
``map_concat`` fails on a repeated key). These helpers give the Python
meaning with native higher-order functions, so they run inside whole-stage
code generation over whole columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def full(n: int | Column, value) -> Column:
    """``[value] * n``."""
    return F.array_repeat(F.lit(value) if not isinstance(value, Column) else value, n)


def from_text(col, sep: str = ",", element_type: str = "double") -> Column:
    """Numbers separated by ``sep`` (a regex) into an array; a bad item becomes NULL."""
    return F.transform(F.split(F.trim(_c(col)), sep), lambda x: F.trim(x).try_cast(element_type))


def py_get(col, i: int | Column) -> Column:
    """``xs[i]`` with negative indexes from the end; NULL when out of range."""
    i = F.lit(i) if not isinstance(i, Column) else i
    return F.try_element_at(_c(col), F.when(i >= 0, i + 1).otherwise(i))


def py_slice(col, start: int, stop: int | None = None, step: int = 1) -> Column:
    """``xs[start:stop:step]`` for non-negative start/stop and a positive step."""
    arr = _c(col)
    n = F.size(arr)
    hi = n if stop is None else F.least(F.lit(stop), n)
    picked = F.filter(arr, lambda x, i: (i >= start) & (i < hi) & (((i - start) % step) == 0))
    return picked


def remove_first(col, value) -> Column:
    """``xs.remove(value)``: drop only the first match (``array_remove`` drops all)."""
    arr = _c(col)
    pos = F.array_position(arr, F.lit(value) if not isinstance(value, Column) else value)
    return F.when(pos == 0, arr).otherwise(F.filter(arr, lambda x, i: i != pos - 1))


def pop(col, i: int = -1) -> Column:
    """The list without element ``i`` (``xs.pop(i)``, negative from the end)."""
    arr = _c(col)
    idx = F.when(F.lit(i) >= 0, F.lit(i)).otherwise(F.size(arr) + i)
    return F.filter(arr, lambda x, j: j != idx)


def rotate(col, n: int) -> Column:
    """``deque.rotate(n)``: move the last n items to the front (negative n rotates left)."""
    arr = _c(col)
    size = F.size(arr)
    k = F.when(size > 0, ((F.lit(n) % size) + size) % size).otherwise(0)
    tail = F.filter(arr, lambda x, i: i >= size - k)
    head = F.filter(arr, lambda x, i: i < size - k)
    return F.concat(tail, head)


def extend_left(col, other) -> Column:
    """``deque.extendleft(other)``: items are prepended one by one, so they arrive reversed."""
    return F.concat(F.reverse(_c(other)), _c(col))


def zip_shortest(a, b) -> Column:
    """``zip(a, b)``: pairs up to the shorter list."""
    a, b = _c(a), _c(b)
    n = F.least(F.size(a), F.size(b))
    return F.slice(F.arrays_zip(a, b), 1, n)


def zip_longest(a, b, fill) -> Column:
    """``itertools.zip_longest(a, b, fillvalue=fill)`` as an array of (left, right) structs."""
    a, b = _c(a), _c(b)
    n = F.greatest(F.size(a), F.size(b))
    f = F.lit(fill) if not isinstance(fill, Column) else fill
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(idx, lambda i: F.struct(
        F.when(i < F.size(a), F.try_element_at(a, i + 1)).otherwise(f).alias("left"),
        F.when(i < F.size(b), F.try_element_at(b, i + 1)).otherwise(f).alias("right")))


def fold_sum(col, init=0.0) -> Column:
    """``reduce(lambda acc, x: acc + x, xs, init)`` over non-NULL items."""
    return F.aggregate(_c(col), F.lit(init).cast("double"), lambda acc, x: acc + F.coalesce(x.cast("double"),
                                                                                           F.lit(0.0)))


def row_stats(col) -> Column:
    """Axis-1 statistics of a numeric array: (size, sum, mean, min, max) of its non-NULL items."""
    arr = F.filter(_c(col), lambda x: x.isNotNull())
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    n = F.size(arr)
    return F.struct(n.alias("size"), total.alias("sum"), F.try_divide(total, F.when(n > 0, n)).alias("mean"),
                    F.array_min(arr).cast("double").alias("min"), F.array_max(arr).cast("double").alias("max"))


def reshape_rows(col, ncols: int) -> Column:
    """Row-major reshape of a flat array into rows of ``ncols``; NULL when the size does not divide."""
    arr = _c(col)
    n = F.size(arr)
    rows = F.transform(F.sequence(F.lit(0), F.greatest(n / ncols - 1, F.lit(0)).cast("int")),
                       lambda r: F.slice(arr, r * ncols + 1, ncols))
    return F.when((n > 0) & (n % ncols == 0), rows)


def split_equal(col, parts: int) -> Column:
    """``np.split(xs, parts)``: equal consecutive pieces; NULL when the size does not divide."""
    arr = _c(col)
    n = F.size(arr)
    width = (n / parts).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice(arr, p * width + 1, width))
    return F.when((n > 0) & (n % parts == 0), pieces)


def map_update(left, right) -> Column:
    """``dict.update``: keys of ``right`` overwrite those of ``left``."""
    left, right = _c(left), _c(right)
    kept = F.map_filter(left, lambda k, v: ~F.array_contains(F.map_keys(right), k))
    return F.map_concat(kept, right)


def map_setdefault(left, right) -> Column:
    """Add the keys of ``right`` that ``left`` lacks; existing values stay (``setdefault``)."""
    left, right = _c(left), _c(right)
    extra = F.map_filter(right, lambda k, v: ~F.array_contains(F.map_keys(left), k))
    return F.map_concat(left, extra)


def map_get(m, key, default=None) -> Column:
    """``d.get(key, default)``: the default only when the key is absent (a NULL value stays NULL)."""
    m = _c(m)
    k = F.lit(key) if not isinstance(key, Column) else key
    d = F.lit(default) if not isinstance(default, Column) else default
    return F.when(F.array_contains(F.map_keys(m), k), F.try_element_at(m, k)).otherwise(d)
