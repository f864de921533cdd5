"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

TABLES = ("sensor_messages", "export_lines", "reading_archive", "events")


def duckdb_rows(sql: str, folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return ("f", float(v))
    return v


def _close(a, b, rel):
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if x == y:
            return True
        if math.isinf(x) or math.isinf(y):
            return False
        return abs(x - y) <= rel * max(abs(x), abs(y), 1e-300)
    return a == b


def compare(spark_rows, ref_rows, rel: float = 0.0):
    """Return (ok, message) comparing two row lists as multisets; floats within ``rel``."""
    left = Counter(tuple(_norm(v) for v in r) for r in spark_rows)
    right = Counter(tuple(_norm(v) for v in r) for r in ref_rows)
    if left == right:
        return True, "identical"
    only_l = left - right
    only_r = right - left
    if rel > 0 and sum(only_l.values()) == sum(only_r.values()):
        key = _sort_key
        ls = sorted(only_l.elements(), key=key)
        rs = sorted(only_r.elements(), key=key)
        if all(len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)) for a, b in zip(ls, rs)):
            return True, f"{len(ls)} rows equal within {rel}"
    sample_l = list(only_l.elements())[:3]
    sample_r = list(only_r.elements())[:3]
    return False, (
        f"spark {sum(left.values())} rows, reference {sum(right.values())}; "
        f"only in spark {sum(only_l.values())} e.g. {sample_l}; only in reference {sum(only_r.values())} e.g. {sample_r}"
    )


def _sort_key(row):
    return tuple("" if (isinstance(x, tuple) and x and x[0] == "f") else str(x) for x in row)
