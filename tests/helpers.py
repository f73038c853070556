"""Shared test helpers: DuckDB views over a tables folder and multiset row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["devices", "device_states", "entity_links", "entities", "state_types", "product_types", "fitted_parts",
          "part_types", "sim_pages", "sim_details", "invoice_catalog", "invoice_lines"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.000001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def rows_of_spark(df, columns=None) -> Counter:
    cols = columns or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def rows_of_duck(con, sql: str, columns) -> Counter:
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) AS q")
    return Counter(tuple(norm(v) for v in r) for r in rel.fetchall())


def assert_same(left: Counter, right: Counter, label: str = "") -> None:
    if left == right:
        return
    only_l = left - right
    only_r = right - left
    msg = [f"{label}: {sum(only_l.values())} rows only in spark, {sum(only_r.values())} only in reference"]
    msg += [f"  spark: {r}" for r in list(only_l)[:5]]
    msg += [f"  ref:   {r}" for r in list(only_r)[:5]]
    raise AssertionError("\n".join(msg))
