"""Shared fixtures: one local Spark session and SQL comparison helpers.

The folder holding the sf0.001, sf0.01 and sf0.1 data folders comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from prognos.session import build_session

TABLES = ["label_shards", "cohort_cases", "model_scores", "model_configs",
          "marker_dictionary", "clinical_records", "orders", "customer"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="prognos-test-")
    session = build_session(
        master="local[8]", app_name="prognos-tests", shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "8g",
                    "spark.checkpoint.dir": ckpt,
                    "spark.sql.sources.partitionOverwriteMode": "static"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(tuple(value))
    return value


def normalised_rows(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_as_sql(df, sql: str, folder: str, ordered: bool = False):
    """Spark result equals the DuckDB result of ``sql`` over ``folder``."""
    con = duck(folder)
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert list(df.columns) == names, (df.columns, names)
    got = df.collect()
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == \
            [tuple(_norm(v) for v in r) for r in expected]
    else:
        assert normalised_rows(got) == normalised_rows(expected)
    return got
