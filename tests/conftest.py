"""Shared fixtures: one local Spark session, the test data folders, and a result comparer."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from tessera.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4)
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tessera-test-")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        return pd.Timestamp(v).tz_localize(None).isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if v is pd.NaT:
        return None
    return v


def _key(row):
    def one(x):
        if x is None:
            return (1, "")
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            return (0, format(float(x), ".6e") if x >= 0 else "-" + format(-float(x), ".6e"))
        return (0, str(x))
    return tuple(one(x) for x in row)


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_key)


def close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same(sdf, data_dir: str, sql: str, rel: float = 1e-9, abs_: float = 1e-6):
    """Spark result equals the DuckDB result of ``sql`` as a multiset of rows."""
    got = sdf.toPandas()
    want = duck(data_dir, sql)
    assert set(got.columns) == set(want.columns), (list(got.columns), list(want.columns))
    cols = list(want.columns)
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for rg, rw in zip(g, w):
        assert all(close(x, y, rel, abs_) for x, y in zip(rg, rw)), (rg, rw)
