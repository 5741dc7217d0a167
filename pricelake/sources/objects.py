"""Read and write individual objects in an object store from Spark tasks.

Spark's readers list every path up front and fail if one is missing. Notifications are meant to
avoid that listing and may reference missing objects, so tasks fetch the objects directly instead.
"""

from collections.abc import Callable, Iterator
from functools import cache
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pricelake.sources.folders import Folder

OBJECT_LOCATION_COLUMNS = ("bucket_name", "object_key")

# Takes distinct object locations and returns those that exist, with their file_id and file_text.
# file_id only distinguishes files that share a location.
FileStore = Callable[[DataFrame], DataFrame]


def make_table_store(files: DataFrame) -> FileStore:
    """Create a `FileStore` backed by a DataFrame with one row per file."""

    def fetch_files(locations: DataFrame) -> DataFrame:
        matched_files = files.join(
            locations, list(OBJECT_LOCATION_COLUMNS), "left_semi"
        )
        return matched_files.select(*OBJECT_LOCATION_COLUMNS, "file_id", "file_text")

    return fetch_files


def make_bucket_store(prefix: str = "s3://") -> FileStore:
    """Create a `FileStore` that reads objects from ``<prefix><bucket_name>/<object_key>``."""

    def read_objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_bucket = cache(lambda bucket: open_store(prefix + bucket))
        for batch in batches:
            for location in batch.to_pylist():
                fs, bucket_path = open_bucket(location["bucket_name"])
                path = f"{bucket_path}/{location['object_key']}"
                if fs.get_file_info(path).type == FileType.File:
                    with fs.open_input_stream(path) as stream:
                        text = stream.read().decode(errors="replace")
                    yield pa.RecordBatch.from_pylist([location | {"file_text": text}])

    def fetch_files(locations: DataFrame) -> DataFrame:
        # Locations come from untrusted messages. Treat unsafe ones as missing to block path traversal.
        is_safe_location = col("bucket_name").rlike(r"\A\w[\w.-]*\z") & ~col(
            "object_key"
        ).rlike(r"(\A|/)\.{0,2}(/|\z)|\x00")
        num_partitions = locations.sparkSession.sparkContext.defaultParallelism
        return (
            locations.filter(is_safe_location)
            .select(*OBJECT_LOCATION_COLUMNS)
            .repartition(num_partitions, *OBJECT_LOCATION_COLUMNS)
            .mapInArrow(
                read_objects, "bucket_name string, object_key string, file_text string"
            )
            .withColumn("file_id", lit(0).cast("bigint"))
        )

    return fetch_files


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``file_text`` to ``folder`` under its ``file_name``.

    Each file is written to a temporary path and then renamed, so task retries are safe and
    streaming readers never see partial files. If Arrow cannot open the file system, fall back to
    a much slower Spark write partitioned by ``file_name``.
    """
    uri = Folder(files.sparkSession, folder).uri

    def write_objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_store(uri)
        for batch in batches:
            for name, text in zip(batch["file_name"], batch["file_text"]):
                temp_path = f"{root}/.{uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                fs.move(temp_path, f"{root}/{name.as_py()}")
            yield batch.select(["file_name"])

    output_files = files.select("file_name", "file_text")
    if can_open_store(uri):
        fs, root = open_store(uri)
        fs.create_dir(root)
        output_files.mapInArrow(write_objects, "file_name string").count()
    else:
        output_files.write.mode("append").partitionBy("file_name").text(uri)


def open_store(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, mapping ``s3a://`` to ``s3://``."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@="))


def can_open_store(uri: str) -> bool:
    """Return whether Arrow can open the URI's file system. Some only have a Spark connector."""
    try:
        open_store(uri)
    except (pa.ArrowInvalid, OSError):
        return False
    return True
