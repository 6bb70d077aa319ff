"""Helpers that compare a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

from shoplens.sources.schemas import TABLE_NAMES


DUCK_TO_SPARK = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
                 "DATE": "date", "TIMESTAMP": "timestamp", "BOOLEAN": "boolean"}


def duckdb_types(root: str, sql: str) -> list[str]:
    """Column types of the DuckDB result, as Spark type names."""
    con = _connect(root)
    return [DUCK_TO_SPARK.get(str(t), str(t)) for t in con.sql(sql).types]


def _connect(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    return _connect(root).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, pd.Timestamp):
        return v.date() if v.hour == 0 and v.minute == 0 and v.second == 0 else v.to_pydatetime()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in pdf.astype(object).itertuples(index=False)]
    return sorted(rows, key=_key)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-6):
    got_pdf = spark_df.toPandas()
    assert list(got_pdf.columns) == list(expected.columns), (list(got_pdf.columns), list(expected.columns))
    got, exp = rows_of(got_pdf), rows_of(expected)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for i, (g, e) in enumerate(zip(got, exp)):
        for c, (a, b) in enumerate(zip(g, e)):
            name = expected.columns[c]
            if a is None or b is None:
                assert a is None and b is None, f"row {i} col {name}: {a!r} != {b!r}\n{g}\n{e}"
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), \
                    f"row {i} col {name}: {a!r} != {b!r}\n{g}\n{e}"
            else:
                if hasattr(a, "date") and not hasattr(b, "date"):
                    a = a.date()
                assert str(a) == str(b), f"row {i} col {name}: {a!r} != {b!r}\n{g}\n{e}"
