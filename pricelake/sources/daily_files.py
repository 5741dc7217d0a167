"""Read and export CSV files of daily closes, resolving columns by header name."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from pricelake.errors import required
from pricelake.functions import csv_text
from pricelake.functions.csv_text import split_csv_fields, split_csv_records, csv_value
from pricelake.operators.running import (
    RunningAggregate,
    agg_preceding,
    agg_following,
    with_running_aggregates,
)
from pricelake.session import batched_listing, stored
from pricelake.sources.file_rows import split_and_rebalance, strip_byte_order_mark
from pricelake.sources.folders import Folder, escape_glob, read_file_stream

# Maps CSV header names to raw column names.
HEADER_TO_COLUMN = {
    "company": "company",
    "date": "price_date",
    "close_price": "close_price",
}

SMALL_FILE_BYTES = 16 * 1024 * 1024

FILE_METADATA_EXPRS = (
    "_metadata.file_path AS file_path",
    "_metadata.file_modification_time AS modified_at",
)
_FILE_KEY = ["file_path", "modified_at"]
_SNIFF_BYTES = 1024 * 1024
# Any other extension may indicate a compressed file, which Spark's text reader decompresses.
_UNCOMPRESSED_PATH_PATTERN = r"(?i)(\.csv|\.txt|/[^./]*)\z"


class ExportResult(NamedTuple):
    """Name, output path and row count of an export."""

    name: str
    path: str
    rows: int


def read_daily_files(
    spark: SparkSession, paths: Sequence[str], small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Read files or directories as raw closes with their ``file_path`` and ``modified_at``.

    Columns are resolved from each file's own header, and all files use the same parsing logic.
    File size only determines whether a file is read whole by one task or split across tasks.
    """
    paths = sorted(set(required(paths, "a CSV path")))
    is_small = col("_metadata.file_size") <= small_file_bytes
    with batched_listing(spark):
        files = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
    records = _extract_data_records(
        files.filter(is_small).selectExpr(*FILE_METADATA_EXPRS, "value AS file_text")
    )
    if files.filter(~is_small).rdd.getNumPartitions():
        lines = spark.read.text(paths, recursiveFileLookup=True).filter(~is_small)
        records = records.unionByName(_extract_records_from_lines(lines))
    return _parse_record_fields(records)


def watch_daily_files(
    spark: SparkSession, source_dir: str, small_file_bytes: int
) -> DataFrame:
    """Stream the ``path``, ``file_path`` and ``modified_at`` of files arriving in a directory.

    Small, uncompressed files include their ``file_text``. Read the rest with `read_daily_files`.
    """
    files = read_file_stream(spark, source_dir, "binaryFile", None).selectExpr(
        "*", *FILE_METADATA_EXPRS
    )
    should_inline = (col("length") <= small_file_bytes) & col("path").rlike(
        _UNCOMPRESSED_PATH_PATTERN
    )
    inlined_files = files.filter(should_inline).selectExpr(
        "path", *_FILE_KEY, "string(content) AS file_text"
    )
    file_refs = files.filter(~should_inline).select("path", *_FILE_KEY)
    return inlined_files.unionByName(file_refs, allowMissingColumns=True)


def parse_daily_files(files: DataFrame) -> DataFrame:
    """Parse each ``file_text`` into raw closes, preserving the other input columns.

    Columns are resolved from each file's own header. A missing column is null in that file's rows.
    """
    return _parse_record_fields(split_and_rebalance(files, _extract_data_records))


def _extract_data_records(files: DataFrame) -> DataFrame:
    """Return each ``record`` after the header, with its file's column indices in ``places``."""
    return (
        files.withColumn(
            "records", split_csv_records(strip_byte_order_mark(col("file_text")))
        )
        .withColumn("places", _get_header_indices(get("records", 0)))
        .select("*", posexplode_outer("records").alias("place_in_file", "record"))
        .filter(col("place_in_file") > 0)
        .drop("file_text", "records", "place_in_file")
    )


def _parse_record_fields(records: DataFrame) -> DataFrame:
    fields = (get("fields", col("places")[i]) for i in range(len(HEADER_TO_COLUMN)))
    return (
        records.withColumn("fields", split_csv_fields(col("record")))
        .withColumns(dict(zip(HEADER_TO_COLUMN.values(), map(csv_value, fields))))
        .drop("record", "places", "fields")
    )


def _get_header_indices(header: Column) -> Column:
    """Return the zero-based index of each `HEADER_TO_COLUMN` key in a header, or -1 if missing."""
    names = transform(split_csv_fields(header), csv_value)
    return array(
        *(array_position(names, name).cast("int") - 1 for name in HEADER_TO_COLUMN)
    )


def _extract_records_from_lines(lines: DataFrame) -> DataFrame:
    """Extract records like `_extract_data_records`, from files read line by line across tasks.

    Each line is one record, except in the rare files with an unclosed quote at the end of a line.
    """
    records = _add_line_positions(lines.filter(col("value") != "")).withColumnRenamed(
        "line", "record"
    )
    open_quote_files = records.filter(csv_text.may_open_field(col("record"))).select(
        "file_path"
    )
    if uris := [uri for (uri,) in open_quote_files.distinct().collect()]:
        reassembled = stored(
            _reassemble_multiline_records(
                _read_lines_with_endings(lines.sparkSession, uris)
            )
        )
        records = records.filter(~col("file_path").isin(uris)).unionByName(reassembled)

    first_record = F.min(struct("position", "record")).alias("first")
    headers = records.groupBy("file_path").agg(first_record)
    headers = headers.withColumn("places", _get_header_indices(col("first.record")))
    is_after_header = col("position") > col("first.position")
    return (
        records.join(stored(headers), "file_path")
        .filter(is_after_header)
        .drop("position", "first")
    )


def _add_line_positions(lines: DataFrame, line_sep: str = "") -> DataFrame:
    """Materialise each ``line`` with a ``position`` sort key that preserves its order in the file."""
    position = struct(
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line_no"),
        lit(0).alias("record_no"),
    )
    line = concat("value", lit(line_sep)).alias("line")
    return stored(
        lines.select(*map(expr, FILE_METADATA_EXPRS), position.alias("position"), line)
    )


def _read_lines_with_endings(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read files as lines, preserving the line endings needed to restore multiline quoted fields."""
    paths_by_line_sep: dict[str, list[str]] = {}
    for path in map(unquote, uris):
        parent_dir, _, file_name = path.rpartition("/")
        sample = Folder(spark, f"{parent_dir}/").read_bytes(file_name, _SNIFF_BYTES)
        paths_by_line_sep.setdefault(chr(max(b"\n\r", key=sample.count)), []).append(
            escape_glob(path)
        )
    return reduce(
        DataFrame.union,
        (
            _add_line_positions(spark.read.text(paths, lineSep=sep), sep)
            for sep, paths in paths_by_line_sep.items()
        ),
    )


def _reassemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines that a quoted field may span, then split the result into records.

    A field can span a line break only if the preceding quote may be an opening quote and the next
    may be a closing quote. Every other line break is guaranteed to be a record boundary.
    """
    line, position = col("line"), col("position")

    def make_quote_marker(condition: Column) -> Column:
        return when(
            csv_text.has_unescaped_quote(line),
            struct(position, condition.alias("fits")),
        )

    def add_running_aggregates_per_file(
        rows: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        return with_running_aggregates(
            rows, _FILE_KEY, ["position"], position["block"], **aggregates
        )

    with_quote_markers = add_running_aggregates_per_file(
        lines,
        opening=agg_preceding(F.max, make_quote_marker(csv_text.may_open_field(line))),
        closing=agg_following(F.min, make_quote_marker(csv_text.may_close_field(line))),
    )
    next_quote = coalesce(make_quote_marker(csv_text.may_close_field(line)), "closing")
    is_record_start = ~(col("opening.fits") & next_quote["fits"]).eqNullSafe(True)
    with_record_starts = with_quote_markers.select(
        *lines.columns, when(is_record_start, position).alias("start")
    )
    return (
        add_running_aggregates_per_file(
            with_record_starts, earlier_start=agg_preceding(F.max, col("start"))
        )
        .groupBy(*_FILE_KEY, coalesce("start", "earlier_start").alias("start"))
        .agg(sort_array(collect_list(struct(position, line)))["line"].alias("lines"))
        .select(
            "*",
            posexplode(split_csv_records(array_join("lines", ""))).alias(
                "place", "record"
            ),
        )
        .withColumn("position", col("start").withField("record_no", col("place")))
        .select(*_FILE_KEY, position, "record")
    )


def export_daily_csv(
    daily: DataFrame, output_dir: str, export_time: datetime, line_sep: str = "\n"
) -> ExportResult:
    """Export closes in the loader's CSV format to ``output_dir/<export timestamp>``.

    Nulls and empty strings are written as empty fields. ``line_sep`` must be LF or CR.
    """
    name = f"{export_time:%Y%m%d%H%M%S}"
    path = f"{required(output_dir, 'the export folder')}/{name}"
    observation = Observation()
    rows = daily.select("company", "close_date", "close_price").toDF(*HEADER_TO_COLUMN)
    rows.observe(observation, count("*").alias("rows")).write.csv(
        path,
        header=True,
        lineSep=line_sep,
        encoding="UTF-8",
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return ExportResult(name, path, observation.get["rows"])
