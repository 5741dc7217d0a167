"""An isolated lake in the shared scratch directory, so jobs never modify the source tables."""

from collections.abc import Callable, Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    lpad,
    percentile_approx,
    regexp_extract,
    regexp_replace,
    rpad,
)
from pyspark.sql.streaming import StreamingQuery

from pricelake.lake import PriceLake
from pricelake.session import (
    batched_listing,
    driver_side_listing,
    new_scratch_path,
    spread,
)
from pricelake.sources.objects import write_files
from pricelake.sources.table import Table
from pricelake.streaming.schedule import Schedule

# Default load and export timestamp, fixed so that results are reproducible.
RUN_TIME = datetime(2025, 4, 1)

StartedQueries = StreamingQuery | Sequence[StreamingQuery]


class Sandbox:
    """An empty ``lake``, a ``staging`` directory and a ``schedule`` that drains available input."""

    def __init__(self, spark: SparkSession, views: bool = False):
        self.spark = spark
        self.root = new_scratch_path(spark)
        self.lake = PriceLake.at(
            spark, self.root, f"box_{uuid4().hex}_" if views else None
        )
        self.staging = self.path("staging")
        self.schedule = Schedule(self.path("checkpoint"))

    def path(self, name: str) -> str:
        """Return a path inside the sandbox."""
        return f"{self.root}/{name}"

    def with_daily(self, df: DataFrame) -> Table:
        """Seed the daily table with a copy of ``df`` and return the table."""
        return self.lake.daily.import_rows(df)

    def with_history(self, df: DataFrame) -> Table:
        """Seed the history table with a copy of ``df`` and return the table."""
        return self.lake.history.import_rows(df)

    def stage(self, files_df: DataFrame, extension: str) -> str:
        """Write each row of ``files_df`` as a staged file and return the staging directory.

        Files are named ``<modified_at>_<sortable id>_<file_id>`` so that they sort by arrival.
        """
        timestamp = rpad(
            regexp_replace(col("modified_at").cast("string"), r"\D", ""), 20, "0"
        )
        sortable_id = lpad(F.hex(col("file_id").bitwiseXOR(-(2**63))), 16, "0")
        file_name = format_string(
            f"%s_%s_%s.{extension}", timestamp, sortable_id, "file_id"
        )
        write_files(files_df.withColumn("file_name", file_name), self.staging)
        return self.staging

    @staticmethod
    def file_id(path: Column) -> Column:
        """Extract the ``file_id`` from the path of a file written by `stage`."""
        return (
            regexp_extract(path, r"\d{20}_\w{16}_(-?\d+)\.", 1)
            .cast("bigint")
            .alias("file_id")
        )

    def replay_files(
        self,
        files_df: DataFrame,
        extension: str,
        start_job: Callable[[str], StartedQueries],
    ) -> None:
        """Stage the files in two batches and run the streaming job after each batch."""
        with driver_side_listing(self.spark, self.staging):
            for (batch_df,) in _split_at_median([files_df], ["modified_at"]):
                self.run(lambda: start_job(self.stage(batch_df, extension)))

    def replay(
        self, start_job: Callable[..., StartedQueries], **tables: DataFrame
    ) -> None:
        """Replay tables as a job's input streams. Each keyword names its table's ordering column.

        The job processes the first half, stops, then restarts from its checkpoint for the rest.
        """
        for batches in _split_at_median(list(tables.values()), list(tables)):
            streams = []
            for order_col, batch_df in zip(tables, batches):
                input_dir = self.path(f"inbox/{order_col}")
                spread(batch_df).write.mode("append").parquet(input_dir)
                streams.append(
                    self.spark.readStream.schema(batch_df.schema).parquet(input_dir)
                )
            self.run(lambda: start_job(*streams))

    def run(self, start_job: Callable[[], StartedQueries]) -> None:
        """Start a streaming job and block until it has processed all available input."""
        with batched_listing(self.spark):
            queries = start_job()
            for query in queries if isinstance(queries, Sequence) else [queries]:
                query.awaitTermination()


def _split_at_median(
    tables: Sequence[DataFrame], order_cols: Sequence[str]
) -> list[tuple[DataFrame, ...]]:
    """Split each table at the approximate median of its ordering column, keeping ties together."""
    splits = []
    for df, order_col in zip(tables, order_cols):
        (median,) = df.agg(
            percentile_approx(order_col, 0.5, 100).cast("string")
        ).first()
        in_first_half = col(order_col) <= lit(median).cast(
            df.schema[order_col].dataType
        )
        splits.append((df.filter(in_first_half), df.filter(~in_first_half)))
    return list(zip(*splits))
