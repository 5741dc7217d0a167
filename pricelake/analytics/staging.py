"""Pre-load validation checks for staged files and batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from pricelake.functions.json_text import extract_json_members, json_type
from pricelake.functions.values import widen_to_decimal
from pricelake.operators.keys import join_null_safe
from pricelake.schemas import TICK_COLUMNS
from pricelake.sources.notifications import parse_s3_events, explode_queue_messages
from pricelake.sources.objects import OBJECT_LOCATION_COLUMNS
from pricelake.sources.tick_files import parse_ticks, explode_tick_lines


def detect_tick_schema_drift(files: DataFrame) -> DataFrame:
    """List the JSON fields and value types in tick files, since the loader drops unknown fields."""
    parsed_lines = parse_ticks(
        explode_tick_lines(files.select("file_id", "modified_at", "file_text"))
    )
    members = parsed_lines.filter("well_formed").select(
        "file_id", "modified_at", inline(extract_json_members(col("line")))
    )
    field_name = col("name").alias("field_name")
    field_type = json_type(col("json")).alias("json_type")
    field_stats = members.groupBy(field_name, field_type).agg(
        count("*").alias("line_count"),
        count_distinct("file_id").alias("file_count"),
        F.min("modified_at").alias("first_seen"),
    )
    return field_stats.withColumn("expected", col("field_name").isin(*TICK_COLUMNS))


def reconcile_files_with_queue(files: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Classify each object location as ``missing``, ``unannounced``, ``ok`` or ``repeated``.

    If a location was written more than once, its latest file is used.
    """
    latest_files = files.groupBy(*OBJECT_LOCATION_COLUMNS).agg(
        max_by("file_id", struct("modified_at", "file_id")).alias("file_id")
    )
    s3_events = parse_s3_events(explode_queue_messages(envelopes)).dropna(
        subset=OBJECT_LOCATION_COLUMNS
    )
    event_counts = s3_events.groupBy(*OBJECT_LOCATION_COLUMNS).agg(
        count("*").alias("mentions"), count_distinct("envelope_id").alias("envelopes")
    )
    outcome = (
        when(isnull("file_id"), "missing")
        .when(col("envelopes") == 0, "unannounced")
        .when(col("envelopes") == 1, "ok")
        .otherwise("repeated")
    )
    joined = latest_files.join(
        event_counts, list(OBJECT_LOCATION_COLUMNS), "full"
    ).fillna(0, ["mentions", "envelopes"])
    return joined.withColumn("outcome", outcome)


def find_duplicate_batches(raw_ticks: DataFrame) -> DataFrame:
    """Return batches that duplicate an earlier batch under a new ID, ignoring row order.

    The loader would append these batches again. Batches are compared by row count and two sums of
    64-bit row hashes, which avoids collecting a whole batch or joining batches row by row.
    """
    row_json = to_json(struct(*TICK_COLUMNS))
    batches = raw_ticks.groupBy("batch_id").agg(
        F.min("received_at").alias("received_at"),
        count("*").alias("row_count"),
        array(
            *(F.sum(widen_to_decimal(xxhash64(lit(seed), row_json))) for seed in (1, 2))
        ).alias("content"),
    )
    fingerprint_columns = ["row_count", "content"]
    original_batch = F.min(struct("received_at", "batch_id")).alias("original")
    return (
        join_null_safe(
            batches,
            batches.groupBy(fingerprint_columns).agg(original_batch),
            fingerprint_columns,
        )
        .filter(col("batch_id") != col("original.batch_id"))
        .selectExpr(
            "batch_id",
            "received_at",
            "row_count",
            "original.batch_id AS original_batch_id",
            "original.received_at AS original_received_at",
        )
    )
