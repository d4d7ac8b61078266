"""Reference SQL in DuckDB over the input tables, and comparison of its rows with Spark's."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

from claimlens.tables import CASE_TABLES, table_path


def duck(root: str, sql: str):
    """Run SQL in DuckDB over the tables of ``root`` registered under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in CASE_TABLES:
        path = table_path(root, t)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    try:
        import pandas as pd

        if v is pd.NaT:
            return None
    except ImportError:
        pass
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return str(v)[:19].removesuffix(" 00:00:00")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        import numpy as np

        if isinstance(v, np.ndarray):
            return tuple(_norm(x) for x in v.tolist())
        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    try:
        import pandas as pd

        if v is pd.NaT or (not isinstance(v, str) and pd.isna(v)):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_pandas(pdf):
    return sorted((tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False)), key=repr)


def assert_same(spark_df, pdf, rel=1e-9):
    """Spark rows equal DuckDB rows as multisets, floats within a relative tolerance."""
    assert list(spark_df.columns) == list(pdf.columns)
    a, b = rows_of_spark(spark_df), rows_of_pandas(pdf)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
