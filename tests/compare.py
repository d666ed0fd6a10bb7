"""The test-data folder, and a comparison of DataFrames with DuckDB statements as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "crm_cust_info", "crm_prod_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
    "erp_px_cat_g1v2", "landing_lines", "delivery_manifests",
)


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and odd), from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


def duckdb_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duckdb(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def assert_same(df, con, sql: str, drop: tuple[str, ...] = ()) -> int:
    """Assert equal column names and equal row multisets; returns the row count."""
    s_cols, _ = df.columns, None
    d_cur = con.execute(f"SELECT * FROM ({sql}) AS q LIMIT 0")
    d_cols = [d[0] for d in d_cur.description]
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    keep = [c for c in s_cols if c not in drop]
    _, s_rows = rows_of_spark(df.select(*keep))
    quoted = ", ".join(f'"{c}"' for c in keep)
    _, d_rows = rows_of_duckdb(con, f"SELECT {quoted} FROM ({sql}) AS q")
    if s_rows != d_rows:
        only_s = list((s_rows - d_rows).items())[:5]
        only_d = list((d_rows - s_rows).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(s_rows.values())} vs duckdb {sum(d_rows.values())}\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}"
        )
    return sum(s_rows.values())
