"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
import datetime as dt

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if hasattr(v, "is_integer") or isinstance(v, int) and not isinstance(v, bool):
        f = float(v)
        if math.isnan(f):
            return ("n", None)
        return ("f", f)
    if v is None:
        return ("n", None)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def _key(row):
    out = []
    for kind, v in row:
        if kind == "f":
            out.append((kind, round(v, 6)))
        else:
            out.append((kind, v if v is not None else ""))
    return tuple((k, str(v)) for k, v in out)


def _close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, rel: float = 1e-6) -> None:
    """Same columns (by name and order) and the same multiset of rows, floats within ``rel``."""
    cols, rows = duckdb_rows(data_dir, sql)
    assert list(spark_df.columns) == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        ok = all(_close(a, b, rel) for a, b in zip(g, w))
        assert ok, f"row differs:\n spark  {g}\n duckdb {w}"
