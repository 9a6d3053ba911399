"""Shared fixtures: one local Spark session, the input folders and DuckDB views over them."""

from __future__ import annotations

import glob
import os
from decimal import Decimal

import duckdb
import pytest

from filmlake.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and the odd-row copy, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``, named after the file."""
    con = duckdb.connect()
    for path in sorted(glob.glob(f"{folder}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _plain(value):
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    return value


def as_bag(rows) -> list:
    """Rows as a sorted list of plain tuples, numbers rounded, so that two results compare as bags."""
    out = [tuple(_plain(v) for v in row) for row in rows]
    return sorted(out, key=repr)
