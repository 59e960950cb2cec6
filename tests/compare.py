"""Multiset comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import json
import math
import os

import duckdb
import pandas as pd


def duck(tables_dir: str, sql: str, views: dict[str, str] | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, body in (views or {}).items():
        con.execute(f"CREATE VIEW {name} AS {body}")
    return con.execute(sql).fetchdf()


def _missing(v) -> bool:
    if v is None or v is pd.NaT:
        return True
    try:
        return bool(pd.isna(v)) if not isinstance(v, (str, list, dict, tuple)) else False
    except (TypeError, ValueError):
        return False


def _norm(v, kind: str):
    if _missing(v):
        return None
    if kind == "date":
        return str(v)[:10]
    if kind == "timestamp":
        return pd.Timestamp(v).isoformat(sep=" ")
    if kind == "integer":
        return int(v)
    if kind == "double":
        return round(float(v), 6)
    if kind == "json":
        return json.dumps(json.loads(v), sort_keys=True)
    if kind == "boolean":
        return bool(v)
    return v


def _kind(spark_type: str) -> str:
    t = spark_type.lower()
    if t == "date":
        return "date"
    if t.startswith("timestamp"):
        return "timestamp"
    if t in ("bigint", "int", "smallint", "tinyint"):
        return "integer"
    if t in ("double", "float") or t.startswith("decimal"):
        return "double"
    if t == "boolean":
        return "boolean"
    return "other"


def rows_of(pdf, columns, kinds):
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, k) for v, k in zip(rec, kinds)))
    return sorted(out, key=lambda r: json.dumps(r, default=str))


def assert_same_rows(spark_df, duck_pdf, json_columns=()):
    columns = list(spark_df.columns)
    kinds = ["json" if c in json_columns else _kind(t) for c, t in spark_df.dtypes]
    got = rows_of(spark_df.toPandas(), columns, kinds)
    want = rows_of(duck_pdf, columns, kinds)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got  {g}\n want {w}"
