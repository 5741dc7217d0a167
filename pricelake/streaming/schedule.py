"""Trigger and checkpoint configuration for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pricelake.errors import required
from pricelake.sources.table import LoadId


@dataclass(frozen=True)
class Schedule:
    """The trigger interval and checkpoint location of a streaming query.

    ``every`` is a processing-time interval, such as ``"1 minute"``. Without it, the query processes
    all available data and stops. Restarting with the same ``checkpoint`` resumes where it left off.
    """

    checkpoint: str
    every: str | None = None

    def __post_init__(self) -> None:
        required(self.checkpoint, "the checkpoint folder")

    def of(self, query_name: str) -> "Schedule":
        """Return a copy of this schedule with a checkpoint subdirectory for ``query_name``."""
        return replace(self, checkpoint=f"{self.checkpoint}/{query_name}")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start ``writer`` with this trigger and checkpoint location."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, LoadId], object]
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and a load ID that is stable across replays.

        The load ID includes Spark's query ID. A new checkpoint restarts batch IDs at 0 but also
        gets a new query ID, so its batches aren't mistaken for replays.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(
                batch_df, LoadId(required(query_id, "the streaming query id"), batch_id)
            )

        return self.start(stream.writeStream.foreachBatch(process_batch))
