"""Publish ticks to and consume ticks from the keyed record stream.

These jobs are stateless. They write through Spark's file sink, whose metadata log gives
exactly-once output to any Spark reader of the directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode
from pyspark.sql.streaming import StreamingQuery

from pricelake.errors import required
from pricelake.sources.records import (
    RecordStream,
    decode_records,
    encode_records,
    decode_record_value,
)
from pricelake.sources.tick_files import split_lines
from pricelake.streaming.schedule import Schedule


def publish_stream(
    ticks: DataFrame, stream: RecordStream, schedule: Schedule
) -> StreamingQuery:
    """Publish a stream of ticks as newline-delimited records keyed by symbol."""
    return schedule.start(stream.writer(encode_records(ticks)))


def deliver_records(
    records: DataFrame, staging_path: str, quarantine_path: str, schedule: Schedule
) -> list[StreamingQuery]:
    """Write payloads as lines of text files in ``staging_path``, buffered for one trigger interval.

    Every payload is newline-terminated, whether or not it is JSON. Records that aren't valid UTF-8
    are written unchanged as Parquet to ``quarantine_path``.
    """
    text_writer = records.select(
        explode(split_lines(decode_record_value()))
    ).writeStream.format("text")
    quarantine_writer = records.filter(
        decode_record_value().isNull()
    ).writeStream.format("parquet")
    writers = {
        "lines": text_writer.option(
            "path", required(staging_path, "the staging folder")
        ),
        "undecodable": quarantine_writer.option(
            "path", required(quarantine_path, "the set-aside folder")
        ),
    }
    return [schedule.of(name).start(writer) for name, writer in writers.items()]


def consume_records(
    records: DataFrame, output_path: str, schedule: Schedule
) -> StreamingQuery:
    """Decode records into typed ticks and write them as Parquet. Bad payloads don't fail the job."""
    writer = (
        decode_records(records).drop("value", "fault").writeStream.format("parquet")
    )
    return schedule.start(
        writer.option("path", required(output_path, "the output folder"))
    )
