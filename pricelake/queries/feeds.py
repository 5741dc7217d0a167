"""Source and sink queries: notifications, staged files, the keyed stream and exports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_json,
    inline,
    json_object_keys,
    lit,
    size,
)
from pyspark.sql.streaming import StreamingQuery

from pricelake.analytics import staging
from pricelake.functions.values import widen_to_decimal
from pricelake.operators.copies import count_duplicates
from pricelake.operators.keys import join_null_safe
from pricelake.queries import shared_sql as sql
from pricelake.queries.dataset import Dataset
from pricelake.queries.sandbox import RUN_TIME, Sandbox
from pricelake.schemas import TICK_COLUMNS
from pricelake.session import spread
from pricelake.sources import daily_files, records, tick_files
from pricelake.sources.notifications import extract_object_paths, explode_queue_messages
from pricelake.streaming import transport
from pricelake.streaming.loads import stream_tick_files

_PATHS = """record_no, 's3://' || bucket_name || '/' || encoded_key AS path,
    's3://' || bucket_name || '/' || object_key AS decoded_path"""

NOTIFIED_PATHS_SQL = f"""
WITH {sql.NOTIFIED} SELECT notification_id, {_PATHS} FROM announced WHERE path IS NOT NULL
"""


def notification_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file paths referenced by each notification."""
    notifications_df = Dataset(spark, data_dir).table("file_notifications")
    return extract_object_paths(notifications_df, ["notification_id"])


QUEUED_PATHS_SQL = f"""
WITH {sql.QUEUED} SELECT envelope_id, message_no, {_PATHS} FROM announced WHERE path IS NOT NULL
"""


def queue_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file paths referenced by each queue message."""
    messages_df = explode_queue_messages(
        Dataset(spark, data_dir).table("queue_envelopes")
    )
    return extract_object_paths(messages_df, ["envelope_id", "message_no"])


FILES_BESIDE_MENTIONS_SQL = f"""
WITH {sql.QUEUED}
SELECT bucket_name, object_key, file_id, count(envelope_id) AS mentions,
    count(DISTINCT envelope_id) AS envelopes,
    CASE WHEN file_id IS NULL THEN 'missing' WHEN envelopes = 0 THEN 'unannounced'
        WHEN envelopes = 1 THEN 'ok' ELSE 'repeated' END AS outcome
FROM tick_files FULL JOIN announced USING (bucket_name, object_key)
WHERE bucket_name IS NOT NULL AND object_key IS NOT NULL
GROUP BY 1, 2, 3
"""


def reconcile_files_with_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tick files with missing or duplicate notifications, and notifications with no file."""
    data = Dataset(spark, data_dir)
    return staging.reconcile_files_with_queue(
        data.table("tick_files"), data.table("queue_envelopes")
    )


TICK_FIELD_TYPES_SQL = f"""
WITH {sql.FILE_TICKS},
fields AS (SELECT *, unnest(list_distinct(json_keys(doc))) AS field_name FROM typed)
SELECT field_name,
    CASE json_type(doc -> field_name) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
        ELSE 'number' END AS json_type,
    count(*) AS line_count, count(DISTINCT file_id) AS file_count, min(modified_at) AS first_seen,
    field_name IN ('symbol', 'price', 'produced_at') AS expected
FROM fields GROUP BY ALL
"""


def tick_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON fields and value types in staged tick files to detect schema drift."""
    return staging.detect_tick_schema_drift(Dataset(spark, data_dir).raw("tick_files"))


RESENT_BATCHES_SQL = """
WITH batches AS (
    SELECT batch_id, min(received_at) AS received_at, count(*) AS row_count,
        list([symbol, price, produced_at] ORDER BY symbol, price, produced_at) AS content
    FROM raw_ticks GROUP BY batch_id
)
SELECT batch_id, received_at, row_count, first(batch_id) OVER same AS original_batch_id,
    first(received_at) OVER same AS original_received_at
FROM batches WINDOW same AS (PARTITION BY content ORDER BY received_at, batch_id)
QUALIFY batch_id != original_batch_id
"""


def resent_tick_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate raw batches that were resent under a new ID and would be loaded twice."""
    return staging.find_duplicate_batches(Dataset(spark, data_dir).table("raw_ticks"))


OLDEST_RECORDS_SQL = """
SELECT record_id, partition_key, arrived_at, octet_length(payload)::INT AS payload_bytes
FROM stream_records ORDER BY arrived_at, record_id LIMIT 10
"""


def peek_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten oldest stream records with their payload sizes in bytes."""
    return records.peek(Dataset(spark, data_dir).records).selectExpr(
        "record_id",
        "key AS partition_key",
        "arrived_at",
        "octet_length(value) AS payload_bytes",
    )


DECODED_RECORDS_SQL = f"""
WITH {sql.RECORD_TICKS}
SELECT record_id, partition_key, well_formed, symbol, price, produced_at FROM typed
"""


def read_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the stream from the earliest record and return each payload parsed as a tick."""
    records_df = Dataset(spark, data_dir).records
    sandbox = Sandbox(spark)
    output_dir = sandbox.path("decoded")
    sandbox.replay(
        lambda df: transport.consume_records(df, output_dir, sandbox.schedule),
        arrived_at=records_df,
    )
    decoded_df = spark.read.schema(records.decode_records(records_df).schema).parquet(
        output_dir
    )
    return decoded_df.select(
        "record_id", col("key").alias("partition_key"), "well_formed", *TICK_COLUMNS
    )


LANDED_LINES_SQL = r"""
SELECT line, count(*) AS copies
FROM (
    SELECT unnest(regexp_extract_all(try(decode(payload)), '[^\r\n]+')) AS line FROM stream_records
) GROUP BY line
"""


def deliver_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stream payloads to text files and return each distinct line with its count."""
    sandbox = Sandbox(spark)
    quarantine_dir = sandbox.path("undecodable")
    sandbox.replay(
        lambda df: transport.deliver_records(
            df, sandbox.staging, quarantine_dir, sandbox.schedule
        ),
        arrived_at=Dataset(spark, data_dir).records,
    )
    return count_duplicates(
        spark.read.schema("line string").text(sandbox.staging), ["line"]
    )


PUBLISHED_RECORDS_SQL = """
SELECT symbol AS partition_key, to_json(tick)::VARCHAR || chr(10) AS payload, *
FROM (
    SELECT symbol, price, strftime(produced_at, '%Y-%m-%d %H:%M:%S') AS produced_at
    FROM stream_prices_history
) tick
"""


def publish_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full tick history to a stream and return each record with its parsed payload."""
    stream = records.FolderStream(Sandbox(spark).path("stream"))
    records.publish_ticks(spread(Dataset(spark, data_dir).history), stream)
    published_df = stream.read(spark).selectExpr(
        "key AS partition_key", "string(value) AS payload"
    )
    return published_df.select("*", _parse_tick_json("payload"))


SNAPSHOT_WITH_TOTALS_SQL = f"""
WITH {sql.RAW_TICKS}
SELECT symbol, price, produced_at, count(*) OVER own AS history_rows,
    (sum(price) OVER own)::DECIMAL(38, 0) AS price_sum
FROM ticks WINDOW own AS (PARTITION BY symbol) QUALIFY {sql.IS_LATEST}
"""


def publish_deliver_load_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw ticks, write them to files and load the files, restarting each stage once.

    Return the final snapshot, with each symbol's ``history_rows`` and ``price_sum``.
    """
    sandbox = Sandbox(spark)
    stream = records.FolderStream(sandbox.path("stream"))
    lake = sandbox.lake
    publish_schedule, deliver_schedule, load_schedule = map(
        sandbox.schedule.of, ("publish", "deliver", "load")
    )

    def start_stages(raw_df: DataFrame) -> StreamingQuery:
        sandbox.run(lambda: transport.publish_stream(raw_df, stream, publish_schedule))
        published_df = stream.read(spark, streaming=True)
        quarantine_dir = sandbox.path("undecodable")
        sandbox.run(
            lambda: transport.deliver_records(
                published_df, sandbox.staging, quarantine_dir, deliver_schedule
            )
        )
        return stream_tick_files(
            sandbox.staging, lake.history, load_schedule, lake.snapshot
        )

    sandbox.replay(
        start_stages, received_at=Dataset(spark, data_dir).table("raw_ticks")
    )
    totals_df = (
        lake.history.read()
        .groupBy("symbol")
        .agg(
            count("*").alias("history_rows"),
            F.sum(widen_to_decimal("price")).alias("price_sum"),
        )
    )
    return join_null_safe(
        lake.snapshot.read().select(*TICK_COLUMNS), totals_df, ["symbol"]
    )


EXPORTED_CLOSES_SQL = f"""
SELECT strftime({sql.RUN_TIME_SQL}, '%Y%m%d%H%M%S') AS export_name, nullif(company, '') AS company,
    close_date::VARCHAR AS date, close_price::VARCHAR AS close_price
FROM price_by_date
"""


def export_daily_csv(
    spark: SparkSession, data_dir: str, export_time: datetime = RUN_TIME
) -> DataFrame:
    """Export the daily table as CSV and read it back with the daily file reader."""
    daily_df = spread(Dataset(spark, data_dir).daily)
    output_dir = Sandbox(spark).path("exports")
    export = daily_files.export_daily_csv(daily_df, output_dir, export_time)
    columns = (
        col(column).alias(name) for name, column in daily_files.HEADER_TO_COLUMN.items()
    )
    exported_df = daily_files.read_daily_files(spark, [export.path])
    return exported_df.select(lit(export.name).alias("export_name"), *columns)


EXPORTED_TICKS_SQL = """
SELECT symbol, price, strftime(produced_at, '%Y-%m-%d %H:%M:%S') AS produced_at, 3 AS field_count
FROM stream_prices_history
"""


def export_ticks_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tick history as JSON Lines and return each line's values and field count."""
    output_dir = Sandbox(spark).path("export")
    tick_files.export_ticks_json(spread(Dataset(spark, data_dir).history), output_dir)
    field_count = size(json_object_keys("line")).alias("field_count")
    return tick_files.read_tick_lines(spark, [output_dir]).select(
        _parse_tick_json("line"), field_count
    )


def _parse_tick_json(json_col: str) -> Column:
    return inline(
        array(from_json(json_col, "symbol string, price bigint, produced_at string"))
    )
