"""Schemas for the stored tables and their raw inputs."""

DAILY_SCHEMA = "company string, close_date date, close_price bigint, p_year int"
SNAPSHOT_SCHEMA = "symbol string, price bigint, produced_at timestamp_ntz, etl_loading_ts timestamp_ntz"
HISTORY_SCHEMA = f"{SNAPSHOT_SCHEMA}, p_year int"
HISTORY_WITH_EXTRAS_SCHEMA = f"{HISTORY_SCHEMA}, extra_fields map<string, string>"

DAILY_KEY = ("company", "close_date")
TICK_COLUMNS = ("symbol", "price", "produced_at")

# Raw values are kept as strings so that invalid ones reach the cleaning step and are counted.
RAW_TICKS_SCHEMA = (
    "batch_id bigint, line_no bigint, symbol string, price string, produced_at string, "
    "received_at timestamp_ntz"
)
RAW_DAILY_SCHEMA = (
    "batch_id bigint, line_no bigint, company string, price_date string, close_price string, "
    "received_at timestamp_ntz"
)
STAGED_FILES_SCHEMA = (
    "file_id bigint, bucket_name string, object_key string, modified_at timestamp_ntz, "
    "file_text string"
)
STREAM_RECORDS_SCHEMA = (
    "record_id bigint, partition_key string, payload binary, arrived_at timestamp_ntz"
)
NOTIFICATIONS_SCHEMA = "notification_id bigint, received_at timestamp_ntz, body string"
ENVELOPES_SCHEMA = (
    "envelope_id bigint, received_at timestamp_ntz, "
    "messages array<struct<message_id: string, body: string>>"
)
