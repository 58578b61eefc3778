"""Comparison helpers: a Spark result against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "club", "gym_member", "appointment", "attendance", "agreement", "agreement_party",
    "pt_invoice", "agreement_type", "agreement_status", "date_detail", "task_run",
)


def data_dir(sf: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / sf)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows, cols: list[str]) -> Counter:
    return Counter(tuple(_norm(r[c] if not isinstance(r, tuple) else r[i])
                         for i, c in enumerate(cols)) for r in rows)


def spark_rows(df, cols: list[str]):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def assert_same_rows(df, sql: str, folder: str, cols: list[str] | None = None) -> int:
    """Assert that ``df`` and the DuckDB statement return the same multiset of rows."""
    sql_cols, sql_rows = duckdb_rows(sql, folder)
    cols = cols or list(df.columns)
    idx = [sql_cols.index(c) for c in cols]
    expected = Counter(tuple(_norm(r[i]) for i in idx) for r in sql_rows)
    got = Counter(tuple(_norm(v) for v in r) for r in spark_rows(df, cols))
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
    return sum(got.values())
