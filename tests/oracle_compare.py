"""Compare a Spark result with a DuckDB query of the expected rows, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

TABLES = (
    "passages count_lines json_lines edge_lines adjacency_lines visits observations tree_nodes "
    "customer supplier part orders lineitem events documents embeddings pages labels conversations "
    "nation region benchmark"
).split()


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck_connection(folder: str | Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, float(f"{v:.9g}"))
    if isinstance(v, int):
        return (2, float(f"{v:.9g}")) if abs(v) > 2**53 else (2, v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return (4, tuple(_norm(x) for x in v))
    return (5, str(v))


def normalized(rows) -> list:
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def close(a, b, rel: float = 1e-6) -> bool:
    if a == b:
        return True
    if a[0] == 2 and b[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == 4 and b[0] == 4 and len(a[1]) == len(b[1]):
        return all(close(x, y, rel) for x, y in zip(a[1], b[1]))
    return False


def compare(spark_df, con, sql: str, rel: float = 1e-6) -> tuple[bool, str]:
    """True when both results hold the same rows; a message describes the first difference."""
    got_cols = spark_df.columns
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = normalized(res.fetchall())
    got = normalized(spark_df.collect())
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        return False, f"columns differ: {got_cols} vs {want_cols}"
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(close(x, y, rel) for x, y in zip(g, w)):
            return False, f"first differing row: {g} vs {w}"
    return True, f"{len(got)} rows equal"
