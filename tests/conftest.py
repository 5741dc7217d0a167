"""Shared Spark session and dataset fixtures."""

import pytest

from pricelake.lake import PriceLake
from pricelake.session import build_session
from pricelake.streaming.schedule import Schedule
from tests import awkward_data
from tests.support import require_dataset_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(spark_dir / "shared"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        # Use a time zone with DST; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session(spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


class Datasets(dict):
    """Map names to synthetic dataset directories, resolving the smallest provided dataset lazily."""

    def __missing__(self, name):
        return require_dataset_dir({"given": "sf0.001"}[name])


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Return the directories of the smallest provided, edge-case and empty datasets by name."""
    return Datasets(
        awkward=awkward_data.write(tmp_path_factory.mktemp("awkward")),
        empty=awkward_data.write(tmp_path_factory.mktemp("empty"), empty=True),
    )


@pytest.fixture(params=["given", "awkward", "empty"])
def data_dir(request, datasets):
    return datasets[request.param]


@pytest.fixture
def lake(spark, tmp_path):
    return PriceLake.at(spark, str(tmp_path / "lake"))


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "checkpoint"))
