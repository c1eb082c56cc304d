"""Compare a job's result with its reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math
import os

import duckdb

from shoplens.sources.schemas import EVENT_TABLES, RAW_TABLES

PLAN_MODULES = [
    "shoplens.plans.preparation", "shoplens.plans.audits", "shoplens.plans.sales", "shoplens.plans.customers",
    "shoplens.plans.products", "shoplens.plans.funnel", "shoplens.plans.rfm", "shoplens.plans.marts",
    "shoplens.plans.repurchase", "shoplens.plans.visits", "shoplens.plans.campaigns",
]


def reference_queries() -> dict[str, tuple]:
    """name -> (job function, SQL) for every job that has a ``<NAME>_SQL`` constant beside it."""
    out = {}
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(mod_name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr != "TABLES_SQL" and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(mod, name):
                    out[name] = (getattr(mod, name), getattr(mod, attr))
    return out


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES | EVENT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x) if x is None else ""), repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


# Spark type names and the DuckDB types the same values have.
DUCK_TYPES = {
    "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR", "date": "DATE",
    "timestamp_ntz": "TIMESTAMP", "boolean": "BOOLEAN", "decimal(18,2)": "DECIMAL(18,2)", "decimal(38,2)": "DECIMAL(38,2)",
    "array<bigint>": "BIGINT[]", "array<double>": "DOUBLE[]", "array<string>": "VARCHAR[]",
}


def compare(df, sql: str, data_dir: str) -> None:
    """Assert equal columns and types, row counts and order-insensitive values."""
    con = duck(data_dir)
    rel = con.sql(sql)
    ref_cols = rel.columns
    ref_types = [str(t) for t in rel.types]
    ref = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert df.columns == ref_cols, f"columns {df.columns} != {ref_cols}"
    got_types = [DUCK_TYPES.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in df.schema.fields]
    assert got_types == ref_types, f"types {got_types} != {ref_types}"
    assert len(got) == len(ref), f"{len(got)} rows != {len(ref)} reference rows"
    got_s, ref_s = sorted(got, key=_key), sorted(ref, key=_key)
    for g, r in zip(got_s, ref_s):
        assert all(_close(a, b) for a, b in zip(g, r)), f"row {g} != reference {r}"
