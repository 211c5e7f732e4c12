"""Shared fixtures: one local Spark session, the test tables and a DuckDB runner."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from assay.session import scratch_root

TABLES = [
    "influencer_instagram", "influencer_youtube", "pol_ver", "pol_item_ins", "pol_ver_planloc",
    "pol_cov_coding", "pol_cov_amts", "ii_rec", "quote_header", "quote_line",
    "quote_line_schedule_item", "job_last_run", "part", "supplier", "lineitem",
]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("assay-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    scratch_root(session)  # the configured checkpoint folder, or a temporary one when unset
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["odd", "sf0.001"])
def data_dir(request) -> str:
    return str(data_root() / request.param)


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_multiset(a: list[tuple], b: list[tuple]) -> bool:
    return Counter(a) == Counter(b)
