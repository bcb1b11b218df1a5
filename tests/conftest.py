"""Shared fixtures: one local session and the folder of test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from accesslens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(master="local[*]", shuffle_partitions=8, app_name="accesslens-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(data_root: str, name: str) -> str:
    return os.path.join(data_root, name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("access_lines", "text_lines", "pair_lines", "user_tags"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def normalize(value):
    """Comparable form of a cell: floats to 9 significant digits, nested
    values to tuples."""
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def _order_key(row: tuple) -> tuple:
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def sort_rows(rows) -> list[tuple]:
    """Normalized rows in a fixed order; nulls sort last."""
    return sorted((tuple(normalize(v) for v in row) for row in rows), key=_order_key)


def rows_of(df) -> list[tuple]:
    return sort_rows(df.collect())


def lines_df(spark, lines, file_name="f.log"):
    """A line table from a list of texts, offsets counted in UTF-8 bytes."""
    rows, offset = [], 0
    for text in lines:
        rows.append((file_name, offset, text))
        offset += len(text.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "file_name string, byte_offset bigint, line string")
