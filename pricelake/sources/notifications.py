"""Parse S3 event notifications, delivered directly or wrapped in queue messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    posexplode,
    try_url_decode,
    when,
)

from pricelake.functions.binding import let
from pricelake.functions.json_text import (
    is_parsed,
    extract_json_elements,
    truncate_nesting,
    parse_shallow_object,
)
from pricelake.operators.columns import with_columns_once

TEST_EVENT = "s3:TestEvent"

# Parse records individually so that a malformed record doesn't invalidate the others.
_EVENT_RECORD_SCHEMA = (
    "s3 struct<bucket: struct<name: string>, object: struct<key: string>>"
)
_INVALID_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"


def explode_queue_messages(envelopes: DataFrame) -> DataFrame:
    """Explode ``messages`` into one row per message, with a 1-based ``message_no`` and ``body``."""
    messages = envelopes.select(
        "*", posexplode("messages.body").alias("message_no", "body")
    )
    return messages.drop("messages").withColumn("message_no", col("message_no") + 1)


def parse_s3_events(notifications: DataFrame) -> DataFrame:
    """Parse each ``body`` into one row per event record, excluding test events.

    Adds a 1-based ``record_no``, ``bucket_name``, ``encoded_key`` and the URL-decoded
    ``object_key``. Unparseable fields are null. A body without a valid ``Records`` array produces
    a single row with a null bucket and keys.
    """
    records = (
        with_columns_once(
            notifications,
            body=let(truncate_nesting(col("body")), _extract_event_records),
        )
        .select("*", posexplode("body").alias("record_no", "record"))
        .withColumn("record", when(col("record").startswith("{"), col("record")))
    )
    encoded_key = col("record.s3.object.key")
    return (
        with_columns_once(records, record=from_json("record", _EVENT_RECORD_SCHEMA))
        .withColumns(
            {
                "record_no": col("record_no") + 1,
                "bucket_name": col("record.s3.bucket.name"),
                "encoded_key": encoded_key,
                "object_key": when(
                    ~encoded_key.rlike(_INVALID_ESCAPE_PATTERN),
                    try_url_decode(encoded_key),
                ),
            }
        )
        .drop("body", "record")
    )


def _extract_event_records(body: Column) -> Column:
    """Return the ``Records`` array: empty for a test event, ``[null]`` if missing or invalid."""

    def extract_records(parsed: Column) -> Column:
        records = when(parsed["Event"] == TEST_EVENT, array())
        return when(
            is_parsed(parsed), records.otherwise(extract_json_elements(body, "Records"))
        )

    return coalesce(
        let(parse_shallow_object(body, "Event string"), extract_records),
        array(lit(None)),
    )


def extract_object_paths(
    notifications: DataFrame, passthrough_columns: Sequence[str], prefix: str = "s3://"
) -> DataFrame:
    """Return each event's URL-encoded ``path`` and its ``decoded_path``, without deduplicating."""
    paths = parse_s3_events(notifications).select(
        *passthrough_columns,
        "record_no",
        build_object_uri(col("bucket_name"), col("encoded_key"), prefix).alias("path"),
        build_object_uri(col("bucket_name"), col("object_key"), prefix).alias(
            "decoded_path"
        ),
    )
    return paths.filter(col("path").isNotNull())


def build_object_uri(bucket: Column, key: Column, prefix: str = "s3://") -> Column:
    """Build an object URI from a bucket and key. Return null if either is null."""
    return concat(lit(prefix), bucket, lit("/"), key)
