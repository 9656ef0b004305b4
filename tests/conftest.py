"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pytest

from fuzzframe.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", "fuzzframe-tests", 4, {
        "spark.checkpoint.dir": scratch,
        "spark.driver.memory": "6g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck_query(base_dir: str, sql: str):
    """Run reference SQL in DuckDB over the Parquet tables of ``base_dir``."""
    import duckdb

    con = duckdb.connect()
    for name in ("patient_files", "chart_rows", "csv_lines", "fuzzy_terms", "fuzzy_rules"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    import pandas as pd

    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if type(v) is datetime.date:  # DuckDB's data frames hold dates as timestamps
        v = datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf, columns):
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same_rows(spark_df, expected_pdf, keys, tol=1e-6):
    """Same columns, same row count and, row by row after sorting by ``keys``, equal values."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected_pdf.columns), (list(got.columns), list(expected_pdf.columns))
    assert len(got) == len(expected_pdf), (len(got), len(expected_pdf))
    cols = list(got.columns)

    def sort_key(row):
        return tuple((v is None, v if v is not None else 0) for v in (row[cols.index(k)] for k in keys))

    a = sorted(rows_of(got, cols), key=sort_key)
    b = sorted(rows_of(expected_pdf, cols), key=sort_key)
    for ra, rb in zip(a, b):
        for c, va, vb in zip(cols, ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    assert va is None and vb is None, (c, ra, rb)
                else:
                    assert math.isclose(float(va), float(vb), rel_tol=tol, abs_tol=tol), (c, ra, rb)
            else:
                assert va == vb, (c, ra, rb)
