"""Read and write WARC files, plain or compressed with gzip."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricelake.llm.warc_format import BLANK_LINE
from pricelake.sources.folders import Folder
from pricelake.sources.objects import can_open_store, open_store

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_BATCH_BYTES = 8 * 1024 * 1024
_READ_BYTES = 4 * 1024 * 1024


def write_warc_files(
    records: DataFrame, folder: str, compression: str = "gzip"
) -> None:
    """Write each row's ``record`` to a new folder, one WARC file per partition."""
    text_df = records.select(col("record").cast("string"))
    text_df.write.text(folder, compression=compression, lineSep=BLANK_LINE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files into one row per ``record``, with its ``file_path`` and ``record_no``.

    Tasks stream the files record by record, so there is no file size limit. If only Spark can open
    the store, each raw file is loaded into memory instead, subject to Spark's 2 GB limit. Empty
    files yield no records. A truncated, corrupt or non-WARC file raises an error naming the file.
    """
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    schema = "file_path string, record_no bigint, record binary"
    if can_open_store(Folder(spark, path).uri):
        return files.select("path").mapInArrow(_read_records_from_paths, schema)
    return files.select("path", "content").mapInArrow(
        _read_records_from_contents, schema
    )


def _read_records_from_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch["path"].to_pylist():
            store, path = open_store(uri)
            with store.open_input_stream(path, compression=None) as file:
                yield from _iter_record_batches(uri, file)


def _read_records_from_contents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, content in zip(batch["path"].to_pylist(), batch["content"]):
            yield from _iter_record_batches(uri, pa.BufferReader(content.as_buffer()))


def _iter_record_batches(name: str, file: pa.NativeFile) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for record_no, record in enumerate(_iter_gzip_records(file, name), 1):
        rows.append({"file_path": name, "record_no": record_no, "record": record})
        buffered_bytes += len(record)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _iter_gzip_records(file: pa.NativeFile, name: str) -> Iterator[bytes]:
    stream = io.BufferedReader(file, _READ_BYTES)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    try:
        yield from _iter_records(stream, name)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"{name} is not an intact gzip file: {error}") from error


def _iter_records(stream: BinaryIO, name: str) -> Iterator[bytes]:
    while first_line := stream.readline():
        if not first_line.strip():
            continue
        lines = [first_line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"{name} holds something that is not a WARC record")
        block = stream.read(int(length_match[1]))
        if not lines[-1] or len(block) < int(length_match[1]):
            raise ValueError(f"{name} ends in the middle of a record")
        yield header + block
