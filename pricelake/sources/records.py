"""Read and write keyed streams of tick records.

A record is written as a ``key`` and a binary ``value``. Readers also get its ``shard``,
``record_id`` and ``arrived_at`` timestamp.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    pmod,
    shiftright,
    try_validate_utf8,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from pricelake.errors import TableConflictError, required
from pricelake.functions.times import to_utc
from pricelake.operators.cleaning import cast_ticks
from pricelake.operators.columns import with_columns_once
from pricelake.session import concurrent_output_writers
from pricelake.sources.folders import Folder
from pricelake.sources.tick_files import parse_ticks, tick_to_json

_SINK_METADATA_DIR = "_spark_metadata"
# Total write buffer size per task, shared across its open files.
_BUFFER_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class FolderStream:
    """A record stream stored as Parquet files in the folder ``name``, with ``shards`` partitions.

    A key always hashes to the same shard, but multiple tasks can write to a shard, so skewed
    symbols don't cause stragglers. Records are unordered within a shard.
    """

    name: str
    shards: int = 8

    def __post_init__(self) -> None:
        required(self.name, "the stream name")

    def read(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        """Read from the earliest record, deriving record IDs and arrival times from file metadata."""
        reader = spark.readStream if streaming else spark.read
        base_record_id = shiftright(xxhash64("_metadata.file_path"), 1)
        return (
            reader.schema("key string, value binary, shard int")
            .parquet(self.name)
            .withColumn("record_id", base_record_id + col("_metadata.row_index"))
            .withColumn("arrived_at", to_utc(col("_metadata.file_modification_time")))
        )

    def write(self, records: DataFrame) -> None:
        """Append a batch of records. Each task writes directly to one file per shard."""
        if Folder(records.sparkSession, self.name).exists(_SINK_METADATA_DIR):
            raise TableConflictError(
                f"readers of {self.name} see only what a stream wrote to it"
            )
        row_group_bytes = _BUFFER_BYTES // self.shards
        writer = self._sharded(records).write.option(
            "parquet.block.size", row_group_bytes
        )
        with concurrent_output_writers(records.sparkSession, self.shards):
            writer.parquet(self.name, mode="append", partitionBy="shard")

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return an exactly-once writer for a stream of records."""
        folder = Folder(records.sparkSession, self.name)
        if folder.matching("shard=*") and not folder.exists(_SINK_METADATA_DIR):
            raise TableConflictError(
                f"a streaming writer would hide the records in {self.name}"
            )
        writer = self._sharded(records).writeStream.format("parquet")
        return writer.partitionBy("shard").option("path", self.name)

    def _sharded(self, records: DataFrame) -> DataFrame:
        return records.withColumn("shard", pmod(F.hash("key"), lit(self.shards)))


@dataclass(frozen=True)
class KafkaStream:
    """An at-least-once stream on the Kafka topic ``name``. Requires Spark's Kafka connector."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        required(self.name, "the stream name")

    def read(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        """Read from the earliest offset, deriving record IDs from the partition and offset."""
        reader = (spark.readStream if streaming else spark.read).format("kafka")
        records = reader.load(
            subscribe=self.name, startingOffsets="earliest", **self.options
        )
        return records.select(
            col("key").cast("string"),
            "value",
            col("partition").alias("shard"),
            expr("shiftleft(bigint(`partition`), 48) + `offset`").alias("record_id"),
            to_utc(col("timestamp")).alias("arrived_at"),
        )

    def write(self, records: DataFrame) -> None:
        """Append a batch of records."""
        records.write.save(
            format="kafka", mode="append", topic=self.name, **self.options
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a writer for a stream of records."""
        return records.writeStream.format("kafka").options(
            topic=self.name, **self.options
        )


RecordStream = FolderStream | KafkaStream


def encode_records(ticks: DataFrame, newline: bool = True) -> DataFrame:
    """Serialize ticks as UTF-8 JSON records keyed by symbol.

    The trailing newline delimits records when a delivery service concatenates them into files.
    """
    payload = concat(tick_to_json(), lit("\n")) if newline else tick_to_json()
    return ticks.select(
        col("symbol").alias("key"), payload.cast("binary").alias("value")
    )


def publish_ticks(
    ticks: DataFrame, stream: RecordStream | str, newline: bool = True
) -> dict[str, int]:
    """Publish ticks to a stream, or to the `FolderStream` of that name, and return record counts.

    Any write failure fails the job, so ``FailedRecordCount`` is always 0.
    """
    sink = stream if isinstance(stream, RecordStream) else FolderStream(stream)
    observation = Observation()
    sink.write(
        encode_records(ticks, newline).observe(observation, count("*").alias("records"))
    )
    return {"FailedRecordCount": 0, "SuccessRecordCount": observation.get["records"]}


def decode_record_value() -> Column:
    """Decode a record's ``value`` as UTF-8, returning null if it is invalid."""
    return try_validate_utf8(col("value").cast("string"))


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``well_formed``, ``symbol`` and the typed ``price`` and ``produced_at`` to records."""
    return cast_ticks(
        parse_ticks(with_columns_once(records, line=decode_record_value())).drop("line")
    )


def peek(records: DataFrame, limit: int = 10) -> DataFrame:
    """Preview the earliest records, ordered by ``arrived_at`` and ``record_id``."""
    return records.orderBy("arrived_at", "record_id").limit(limit)
