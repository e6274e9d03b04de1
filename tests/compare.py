"""Compare a Spark result with a DuckDB statement over the same tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("client_lines", "mechanics", "task_sheets", "task_rows", "observations", "roads",
          "indicators", "period_types")


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _plain(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    return v


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float)):
        return (2, float(v))
    if isinstance(v, tuple):
        return (3, tuple(_sort_key(x) for x in v))
    return (4, str(v))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
            return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
        return a == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, duck, rel: float = 1e-9, show: int = 5) -> str:
    """'' when both sides hold the same rows (floats within ``rel``), else a short description."""
    a = sorted((tuple(_plain(v) for v in r) for r in spark_rows), key=lambda r: tuple(_sort_key(v) for v in r))
    b = sorted((tuple(_plain(v) for v in r) for r in duck), key=lambda r: tuple(_sort_key(v) for v in r))
    if len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)):
        return ""
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)][:show]
    return f"spark {len(a)} rows, sql {len(b)} rows; first differing pairs: {bad}"
