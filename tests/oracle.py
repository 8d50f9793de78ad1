"""Compare a Spark result with the same query run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["products", "offices", "sales_feed", "sales_corrections", "staff", "staff_intake", "staff_requests", "staff_followups", "app_logs",
          "game_titles", "score_sheets", "raw_orders", "api_payloads", "events", "embeddings",
          "customer", "supplier", "part", "orders", "lineitem", "nation", "region"]


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _split(v, numbers: list):
    """What must be equal in ``v``; its numbers go to ``numbers``."""
    if v is None:
        return ("~null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, (int, float, decimal.Decimal)):
        numbers.append(v)
        return ("n",)
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_split(x, numbers) for x in v))
    if isinstance(v, dict):
        return ("d", tuple((k, _split(v[k], numbers)) for k in sorted(v)))
    if isinstance(v, bytes | bytearray):
        return ("y", bytes(v))
    return ("s", str(v))


def _close(a: list, b: list) -> bool:
    """Whole numbers are equal, others nearly so: sums in another order differ in their last digits."""
    return all(x == y if isinstance(x, int) and isinstance(y, int)
               else math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9) for x, y in zip(a, b))


def _unmatched(a: list, b: list) -> list:
    """The rows of ``a`` without a partner in ``b``."""
    a, b = sorted(a), sorted(b)
    if len(a) == len(b) and all(map(_close, a, b)):
        return []
    left, alone = list(b), []
    for x in a:
        partner = next((i for i, y in enumerate(left) if _close(x, y)), None)
        if partner is None:
            alone.append(x)
        else:
            del left[partner]
    return alone + left


def _spark_value(v):
    if hasattr(v, "asDict"):
        return {k: _spark_value(x) for k, x in v.asDict().items()}
    if isinstance(v, list):
        return [_spark_value(x) for x in v]
    return v


def rows_by_text(rows) -> dict:
    """The numbers of each row, by everything else in the row."""
    out: dict = {}
    for r in rows:
        numbers: list = []
        out.setdefault(tuple(_split(x, numbers) for x in r), []).append(numbers)
    return out


def differences(first, second) -> list:
    """What tells two lists of rows apart, their order aside; nothing if they are equal."""
    a, b = (rows_by_text([tuple(_spark_value(x) for x in r) for r in rows]) for rows in (first, second))
    return [(k, alone[:3]) for k in [*a, *(k for k in b if k not in a)] if (alone := _unmatched(a.get(k, []), b.get(k, [])))]


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """(equal, message) comparing column names and row multisets, fractions up to a millionth."""
    cols = spark_df.columns
    srows = [tuple(_spark_value(x) for x in r) for r in spark_df.collect()]
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    drows = res.fetchall()
    if [c.lower() for c in cols] != [c.lower() for c in dcols]:
        return False, f"columns differ: {cols} vs {dcols}"
    differ = differences(srows, drows)
    if not differ:
        return True, f"{len(srows)} rows equal"
    return False, f"rows differ: spark {len(srows)} duck {len(drows)}; for example {differ[:3]}"
