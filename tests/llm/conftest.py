"""Fixtures for the corpus operators."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.udf import UserDefinedFunction

from tests.support import require_dataset_dir


@pytest.fixture(scope="session")
def corpus_dir():
    return require_dataset_dir("sf0.01")


@pytest.fixture
def without_python_tasks(monkeypatch):
    """Take away every way of running Python in a task."""
    for name in ("mapInArrow", "mapInPandas", "rdd", "toArrow", "toPandas"):
        monkeypatch.setattr(DataFrame, name, None)
    monkeypatch.setattr(UserDefinedFunction, "__call__", None)
