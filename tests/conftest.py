"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from ghgspark.session import build_session

TABLES = [
    "gas_gwp",
    "countries",
    "country_points",
    "sector_crosswalk",
    "formula_sheet",
    "inventory_facts",
    "annual_inventories",
    "sector_snapshot",
    "asset_emissions",
    "city_keys",
    "city_gases",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        shuffle_partitions=8,
        app="ghgspark-tests",
        driver_memory="4g",
        checkpoint_dir=tempfile.mkdtemp(prefix="ghgspark-tests-"),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    return v


def rows(values) -> list[tuple]:
    """Rows as sorted, comparable tuples (floats rounded to 6 places)."""
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def assert_same(df, con, sql: str) -> None:
    """The DataFrame equals the DuckDB query as a multiset, with the same columns."""
    d = con.sql(sql)
    assert df.columns == d.columns
    assert rows(df.collect()) == rows(d.fetchall())
