"""Compare a DataFrame with a DuckDB statement over the same extract files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

EXTRACTS = ["txn_extract", "user_extract", "card_extract", "mcc_extract", "auth_log"]


def duck(source_dir: str, sql: str, as_of: str | None = None):
    con = duckdb.connect()
    for name in EXTRACTS:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    if as_of is not None:
        sql = sql.replace("{as_of}", as_of)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(row):
    return repr(tuple(f"{v:.4g}" if isinstance(v, float) else v for v in row))


def _same(a, b, rel: float) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=rel):
                return False
        elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=rel):
                return False
        elif x != y:
            return False
    return True


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def compare(df, source_dir: str, sql: str, as_of: str | None = None, rel: float = 1e-9):
    """Return a list of differences (empty when the results agree as multisets).

    Floats agree within a relative tolerance; decimals, text and dates exactly.
    """
    cols, expected = duck(source_dir, sql, as_of)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: {df.columns} vs {cols}")
        return problems
    a = sorted((tuple(_norm(v) for v in r) for r in rows_of(df)), key=_coarse)
    b = sorted((tuple(_norm(v) for v in r) for r in expected), key=_coarse)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    bad = [(x, y) for x, y in zip(a, b) if not _same(x, y, rel)]
    if bad:
        problems.append(f"{len(bad)} rows differ, e.g. spark {bad[0][0]} vs duckdb {bad[0][1]}")
    return problems
