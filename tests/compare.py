"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from ledgerlake.sources.schemas import TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, sql: str, data_dir: str):
    cols, expected = duck_rows(sql, data_dir)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    if any(isinstance(v, float) for r in want for v in r):
        assert_close(got, want)
        return
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        extra = list((cg - cw).elements())[:5]
        missing = list((cw - cg).elements())[:5]
        raise AssertionError(f"rows differ; spark-only {extra}; sql-only {missing}")


def assert_close(got, want):
    """Equal rows but for doubles, whose last digits depend on the order of a sum."""
    def keyed(rows):
        return sorted(((repr([v for v in r if not isinstance(v, float)]), [v for v in r if isinstance(v, float)]) for r in rows))

    for (key, a), (other, b) in zip(keyed(got), keyed(want)):
        assert key == other and len(a) == len(b), (key, other)
        assert all(math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-6) for x, y in zip(a, b)), (key, a, b)
