"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = [
    "order_lines", "card_pages", "bank_pages", "inventory_files", "inventory_lines", "office_cells",
    "product_catalog", "unit_values", "accessory_map", "vendor_rules", "documents",
]


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _key(v):
    v = _norm(v)
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def _same(a, b, tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    if isinstance(a, (list, tuple)) or hasattr(a, "tolist"):
        a = list(a.tolist() if hasattr(a, "tolist") else a)
        b = list(b.tolist() if hasattr(b, "tolist") else b)
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_matches(spark_df, data_dir: str, sql: str, keys: list[str], tol: float = 1e-9):
    """Every row and column of the Spark result equals the DuckDB result (row order ignored)."""
    got = spark_df.toPandas()
    want = duckdb_rows(data_dir, sql)
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    got_map = {tuple(_key(v) for v in r[keys]): r for _, r in got.iterrows()}
    assert len(got_map) == len(got), "duplicate keys in result"
    bad = []
    for _, w in want.iterrows():
        k = tuple(_key(v) for v in w[keys])
        g = got_map.get(k)
        if g is None:
            bad.append(("missing", k))
            continue
        for c in want.columns:
            if not _same(g[c], w[c], tol):
                bad.append((k, c, g[c], w[c]))
        if len(bad) > 10:
            break
    assert not bad, bad[:10]
