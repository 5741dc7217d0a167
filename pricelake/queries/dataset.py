"""Reader for a directory of stored tables and raw inputs, each saved as ``<name>.parquet``.

Queries that read only stored tables can also use a lake's root directory.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricelake import lake, schemas
from pricelake.operators.closes import get_valid_closes
from pricelake.session import spread
from pricelake.sources.folders import Folder

TABLES = {
    lake.HISTORY_TABLE_NAME: schemas.HISTORY_SCHEMA,
    lake.DAILY_TABLE_NAME: schemas.DAILY_SCHEMA,
    "raw_ticks": schemas.RAW_TICKS_SCHEMA,
    "raw_daily_prices": schemas.RAW_DAILY_SCHEMA,
    "tick_files": schemas.STAGED_FILES_SCHEMA,
    "daily_files": schemas.STAGED_FILES_SCHEMA,
    "stream_records": schemas.STREAM_RECORDS_SCHEMA,
    "file_notifications": schemas.NOTIFICATIONS_SCHEMA,
    "queue_envelopes": schemas.ENVELOPES_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Read access to the `TABLES` in ``folder``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        if name in (lake.HISTORY_TABLE_NAME, lake.DAILY_TABLE_NAME) and Folder(
            self.spark, self.folder
        ).exists(name):
            return lake.PriceLake.at(self.spark, self.folder).tables[name].read()
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def raw(self, name: str) -> DataFrame:
        """Read a table with enough partitions to run expensive parsing on all cores."""
        return spread(self.table(name))

    @property
    def history(self) -> DataFrame:
        """The stored tick history."""
        return self.table(lake.HISTORY_TABLE_NAME)

    @property
    def daily(self) -> DataFrame:
        """The stored daily table."""
        return self.table(lake.DAILY_TABLE_NAME)

    @property
    def closes(self) -> DataFrame:
        """The valid closing prices from the daily table."""
        return get_valid_closes(self.daily)

    @property
    def records(self) -> DataFrame:
        """The retained tick stream records, with ``key``, ``value``, ID and arrival time."""
        column_mapping = {"partition_key": "key", "payload": "value"}
        return self.table("stream_records").withColumnsRenamed(column_mapping)
