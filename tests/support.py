"""Helpers for building inputs and comparing results."""

import math
import os
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pytest

from pricelake import schemas
from pricelake.queries.dataset import TABLES

at = datetime.fromisoformat
day = date.fromisoformat


def require_dataset_dir(name):
    """Return the path to a test dataset, or fail the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def to_multiset(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples, optionally selecting ``columns``."""
    return Counter(map(tuple, df.select(*(columns or ["*"])).collect()))


def run_sql(data_dir, statement):
    """Run DuckDB SQL over a dataset directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows are equal within floating-point tolerance."""

    def sort_key(row):
        return [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]

    def values_match(a, b):
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) if both_floats else a == b
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(map(values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def make_history_df(spark, *ticks, loaded="2025-01-01"):
    """Build a tick history DataFrame from (symbol, price, time[, partition year]) tuples."""
    rows = [
        (symbol, price, at(time), at(loaded), year[0] if year else at(time).year)
        for symbol, price, time, *year in ticks
    ]
    return spark.createDataFrame(rows, schemas.HISTORY_SCHEMA)


def make_daily_df(spark, *closes):
    """Build daily rows from (company, date, price), with the stored year as an optional fourth."""
    rows = [
        (company, day(close_date), price, year[0] if year else day(close_date).year)
        for company, close_date, price, *year in closes
    ]
    return spark.createDataFrame(rows, schemas.DAILY_SCHEMA)


def make_raw_batch(batch_id, received_at, *rows):
    """Add a batch ID, row number and received time to three-field tick or close rows."""
    return [(batch_id, n, *row, at(received_at)) for n, row in enumerate(rows, 1)]


def write_file(path: Path, text: str) -> str:
    """Write text to a file verbatim, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def list_files_recursive(folder: Path):
    return sorted(folder.rglob("*"))


def wait_for_stream(query):
    """Block until a streaming query has processed all available input.

    Waits twice because the first call may use a file listing that predates the new input.
    """
    query.processAllAvailable()
    query.processAllAvailable()


class Inbox:
    """A Parquet source directory that tests append to and a streaming job reads."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        Path(folder).mkdir(parents=True)

    def send(self, rows):
        df = self.spark.createDataFrame(rows, self.schema)
        df.coalesce(1).write.mode("append").parquet(self.folder)

    @property
    def stream(self):
        return self.spark.readStream.schema(self.schema).parquet(self.folder)


@contextmanager
def stopped_at_publish(table, after=False):
    """Inject a failure just before or after ``table.publish`` and assert that the block raises."""
    original_publish = table.publish

    def failing_publish(*args, **kwargs):
        if after:
            original_publish(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(table, "publish", failing_publish):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
