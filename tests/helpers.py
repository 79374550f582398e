"""Comparison helpers: run reference SQL in DuckDB and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

FEEDS = [
    "stock_changes", "expiry_changes", "price_conditions", "upload_rows", "item_names",
    "item_features", "decisions", "replies", "pos_lines", "goods_receipts", "weather_obs",
]


def duckdb_rows(root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        # Ten significant digits: engines sum doubles in different orders, which moves large
        # values by far less than that but can flip a fixed number of decimals.
        return float(f"{f:.10g}") + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def normalise(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _pair_leftovers(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    """Match rows left over after exact comparison whose numbers differ only in the last digits."""
    left = list(extra.elements())
    unmatched = Counter()
    for row in missing.elements():
        for i, candidate in enumerate(left):
            if _close(row, candidate):
                del left[i]
                break
        else:
            unmatched[row] += 1
    return unmatched, Counter(left)


def assert_same_rows(spark_df, root: str, sql: str):
    cols, expected = duckdb_rows(root, sql)
    actual = [tuple(r) for r in spark_df.select(*cols).collect()]
    want, got = normalise(expected), normalise(actual)
    missing, extra = _pair_leftovers(want - got, got - want)
    assert not missing and not extra, (
        f"{len(missing)} rows missing, {len(extra)} extra; e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
