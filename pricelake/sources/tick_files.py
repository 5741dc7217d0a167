"""Read JSON Lines tick files with a fixed all-string schema, and export ticks as JSON Lines."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    explode,
    flatten,
    floor,
    lit,
    map_from_entries,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    to_json,
    transform,
    when,
    zeroifnull,
)

from pricelake.errors import required
from pricelake.functions.json_text import (
    is_parsed,
    unquote_json_value,
    extract_json_members,
    parse_json_object,
    parse_concatenated_objects,
    split_json_fragments,
    build_parsed_object,
)
from pricelake.operators.columns import with_columns_once
from pricelake.operators.keys import join_null_safe
from pricelake.operators.running import agg_preceding, with_running_aggregates
from pricelake.schemas import TICK_COLUMNS
from pricelake.session import batched_listing
from pricelake.sources.file_rows import (
    LARGE_FILE_THRESHOLD_BYTES,
    is_large_file,
    split_and_rebalance,
    strip_byte_order_mark,
)
from pricelake.sources.folders import read_file_stream

# Parses a DataFrame with a ``line`` column into raw ticks.
TickParser = Callable[[DataFrame], DataFrame]

_TICK_JSON_SCHEMA = ", ".join(f"{name} string" for name in TICK_COLUMNS)
_UNESCAPED_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_CANONICAL_TICK_PATTERN = (
    rf'\A\{{"symbol": ?{_UNESCAPED_STRING_PATTERN}, ?"price": ?[1-9]\d*+(?:\.\d++)?, ?'
    rf'"produced_at": ?{_UNESCAPED_STRING_PATTERN}\}}\n?\z'
)
_NON_BLANK_PATTERN = r"\S"
_LINES_PER_SLICE = 10_000
_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def read_tick_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files or folders as non-blank ``line`` rows with their ``file_path``.

    Large files are split across tasks.
    """
    distinct_paths = sorted(set(required(paths, "a JSON path")))
    with batched_listing(spark):
        return _extract_non_blank_lines(
            spark.read.text(distinct_paths, recursiveFileLookup=True)
        )


def list_input_files(lines: DataFrame) -> DataFrame:
    """Return the ``file_path`` of every file that `read_tick_lines` found, including empty files.

    Empty files produce no rows, so the result is built from the scan's input file listing.
    """
    spark = lines.sparkSession
    jvm = lines.sparkSession._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        lines._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    files = DataFrame(uris.toDF(), spark).toDF("file_path")
    # Normalize URIs without a host: the listing uses file:///a, while the scan uses file:/a.
    return files.withColumn(
        "file_path", regexp_replace("file_path", r"\A(\w+):///", "$1:/")
    )


def watch_tick_lines(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream non-blank lines from ``folder``, reading at most ``max_files`` per micro-batch."""
    return _extract_non_blank_lines(read_file_stream(spark, folder, "text", max_files))


def _extract_non_blank_lines(text: DataFrame) -> DataFrame:
    lines = text.select("_metadata.file_path", col("value").alias("line"))
    return lines.filter(col("line").rlike(_NON_BLANK_PATTERN))


def explode_tick_lines(files: DataFrame) -> DataFrame:
    """Explode each ``file_text`` into non-blank ``line`` rows, with ``line_no`` giving their order."""
    return split_and_rebalance(files, _explode_numbered_lines)


def _explode_numbered_lines(files: DataFrame) -> DataFrame:
    lines = files.select("*", posexplode(_split_file_text()).alias("line_no", "line"))
    return lines.drop("file_text").filter(col("line").rlike(_NON_BLANK_PATTERN))


def _split_file_text() -> Column:
    return split_lines(strip_byte_order_mark(col("file_text")))


def split_lines(text: Column) -> Column:
    """Split ``text`` on CR and LF characters, dropping empty lines."""
    return regexp_extract_all(text, lit(r"[^\r\n]++"), 0)


def parse_ticks(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, adding ``well_formed`` and the three tick fields as strings.

    The fields are null unless the line is exactly one JSON object.
    """
    return _flatten_parsed_fields(
        with_columns_once(lines, parsed=_parse_tick_json(col("line")))
    )


def parse_ticks_with_extras(lines: DataFrame) -> DataFrame:
    """Like `parse_ticks`, but also collect all other non-null fields in an ``extra_fields`` map.

    A map column lets producers add arbitrary fields without a schema change.
    """
    extra_members = F.filter(
        extract_json_members(col("line")),
        lambda member: ~member["name"].isin(*TICK_COLUMNS) & (member["json"] != "null"),
    )
    entries = transform(
        extra_members,
        lambda member: struct(member["name"], unquote_json_value(member["json"])),
    )
    extra_fields = when(col("well_formed"), map_from_entries(entries))
    return parse_ticks(lines).withColumn("extra_fields", extra_fields)


def parse_unframed_ticks(lines: DataFrame) -> DataFrame:
    """Like `parse_ticks`, but accept concatenated JSON objects and return one row per object."""
    is_long = octet_length("line") > LARGE_FILE_THRESHOLD_BYTES
    exploded_fragments = explode(
        parse_concatenated_objects(col("line"), _parse_tick_json)
    )
    short_line_ticks = (
        lines.filter(~is_long).withColumn("parsed", exploded_fragments).drop("line")
    )
    return _flatten_parsed_fields(
        short_line_ticks.unionByName(
            _parse_fragments_distributed(lines.filter(is_long)).drop("place")
        )
    )


def parse_unframed_files(files: DataFrame) -> DataFrame:
    """Like `parse_unframed_ticks` for each ``file_text``, with a ``piece_no`` per ``file_id``.

    Small files are parsed and numbered within a single row. Fragments of large files are parsed in
    parallel, then numbered using the running fragment count of the preceding lines as an offset.
    """
    lines = F.filter(_split_file_text(), lambda line: line.rlike(_NON_BLANK_PATTERN))
    fragments = flatten(
        transform(
            lines, lambda line: parse_concatenated_objects(line, _parse_tick_json)
        )
    )
    exploded_fragments = posexplode(fragments).alias("place", "parsed")
    small_file_ticks = files.filter(~is_large_file()).select(
        "file_id", exploded_fragments
    )

    line_keys = ["file_id", "line_no"]
    large_file_ticks = _parse_fragments_distributed(
        _explode_numbered_lines(files.filter(is_large_file())).select(
            *line_keys, "line"
        )
    )
    offsets = with_running_aggregates(
        large_file_ticks.groupBy(line_keys).count(),
        keys=["file_id"],
        order=["line_no"],
        slices=floor(col("line_no") / _LINES_PER_SLICE),
        before=agg_preceding(F.sum, col("count")),
    )
    all_ticks = small_file_ticks.unionByName(
        large_file_ticks.join(offsets, line_keys), allowMissingColumns=True
    )
    piece_no = (zeroifnull("before") + col("place") + 1).cast("int").alias("piece_no")
    return _flatten_parsed_fields(all_ticks.select("file_id", piece_no, "parsed"))


def _parse_fragments_distributed(lines: DataFrame) -> DataFrame:
    """Explode ``line`` into JSON fragments, each with its index (``place``) and ``parsed`` value.

    Fragments after the first malformed one in a line are dropped. A single task finds a line's
    fragment boundaries, then the fragments are repartitioned and parsed in parallel.
    """
    num_partitions = lines.sparkSession.sparkContext.defaultParallelism
    fragments = (
        lines.withColumn("line_key", sha2("line", 256))
        .select(
            "*", posexplode(split_json_fragments(col("line"))).alias("place", "parsed")
        )
        .drop("line")
        .repartition(num_partitions)
    )
    parsed = with_columns_once(fragments, parsed=_parse_tick_json(col("parsed")))
    errors_by_line = parsed.filter(~is_parsed(col("parsed"))).groupBy("line_key")
    with_first_error = join_null_safe(
        parsed, errors_by_line.agg(F.min("place").alias("last")), ["line_key"], "left"
    )
    return with_first_error.filter("last IS NULL OR place <= last").drop(
        "line_key", "last"
    )


def _parse_tick_json(text: Column) -> Column:
    """Parse one tick, with a fast path that splits the canonical publisher format on quotes."""

    def extract_before_quote(n: int) -> Column:
        return substring_index(substring_index(text, '"', n), '"', -1)

    price = btrim(extract_before_quote(7), lit(":, "))
    fast_path_tick = build_parsed_object(
        symbol=extract_before_quote(4),
        price=price,
        produced_at=extract_before_quote(10),
    )
    return when(text.rlike(_CANONICAL_TICK_PATTERN), fast_path_tick).otherwise(
        parse_json_object(text, _TICK_JSON_SCHEMA)
    )


def _flatten_parsed_fields(df: DataFrame) -> DataFrame:
    parsed = col("parsed")
    well_formed = is_parsed(parsed)
    fields = {name: when(well_formed, parsed[name]) for name in TICK_COLUMNS}
    return df.withColumns({"well_formed": well_formed, **fields}).drop("parsed")


def tick_to_json() -> Column:
    """Serialize the three tick fields as a JSON object, including null fields."""
    return to_json(struct(*TICK_COLUMNS), _JSON_WRITE_OPTIONS)


def export_ticks_json(ticks: DataFrame, path: str) -> None:
    """Write ticks to a new folder as UTF-8 JSON Lines that the tick loader can read."""
    ticks.select(*TICK_COLUMNS).write.options(**_JSON_WRITE_OPTIONS).json(
        required(path, "the export folder")
    )
