"""Compare a Spark result with a DuckDB query over the same Parquet source tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from starmart.schemas import SOURCE_TABLE_NAMES


def data_dir(sf: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, sf)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCE_TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        f = float(v)
        return ("num", None if math.isnan(f) else round(f, 9))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("str", str(v))


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalised(cols: list[str], rows, order: list[str]) -> list[tuple]:
    idx = [cols.index(c) for c in order]
    out = [tuple(_norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=_sort_key)


def compare(df, folder: str, sql: str, ignore: tuple[str, ...] = ()) -> list[str]:
    """Problems found (empty when the results agree as bags of rows)."""
    s_cols = df.columns
    s_rows = [tuple(r) for r in df.collect()]
    d_cols, d_rows = duck_rows(folder, sql)
    problems = []
    if sorted(s_cols) != sorted(d_cols):
        problems.append(f"columns differ: spark={s_cols} duckdb={d_cols}")
        return problems
    order = [c for c in s_cols if c not in ignore]
    a = normalised(s_cols, s_rows, order)
    b = normalised(d_cols, d_rows, order)
    if len(a) != len(b):
        problems.append(f"row count spark={len(a)} duckdb={len(b)}")
    ca, cb = Counter(a), Counter(b)
    diff_a = sorted((ca - cb).elements(), key=_sort_key)
    diff_b = sorted((cb - ca).elements(), key=_sort_key)
    if diff_a or diff_b:
        problems.append(f"{len(diff_a)} spark-only rows, e.g. {diff_a[:2]}; {len(diff_b)} duckdb-only, e.g. {diff_b[:2]}")
    return problems
