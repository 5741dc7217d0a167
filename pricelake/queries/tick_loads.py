"""Queries that load ticks into the history and snapshot tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, lit, pmod, xxhash64

from pricelake import lake
from pricelake.functions.values import widen_to_decimal
from pricelake.operators.cleaning import cast_ticks
from pricelake.operators.copies import count_duplicates
from pricelake.operators.deliveries import tick_report
from pricelake.operators.keys import join_null_safe
from pricelake.plans import announced_loads, corrections, quarantine, tick_load
from pricelake.plans.snapshot import refresh_snapshot
from pricelake.queries import shared_sql as sql
from pricelake.queries.dataset import Dataset
from pricelake.queries.sandbox import RUN_TIME, Sandbox
from pricelake.schemas import HISTORY_WITH_EXTRAS_SCHEMA, TICK_COLUMNS
from pricelake.session import spread
from pricelake.sources import tick_files
from pricelake.sources.objects import make_table_store
from pricelake.sources.table import LoadId, Table

FALLBACK_TIME_FORMATS = tuple(
    date_fmt + time_fmt
    for date_fmt in ("MM/dd/yyyy", "dd-MM-yyyy", "yyyyMMdd")
    for time_fmt in ("", " HH:mm:ss")
)

_HISTORY_COLUMNS_SQL = (
    f"symbol, price, produced_at, {sql.RUN_TIME_SQL} AS etl_loading_ts, "
    "year(produced_at)::INT AS p_year"
)
_QUALITY_COUNTS_SQL = """count(line) AS ingested, count(line) FILTER (price IS NULL) AS bad_price,
    count(price) FILTER (produced_at IS NULL) AS bad_time,
    count(price) FILTER (produced_at IS NOT NULL) AS records_appended"""

HISTORY_AFTER_LOAD_SQL = f"""
WITH {sql.FILE_TICKS}
FROM stream_prices_history UNION ALL SELECT {_HISTORY_COLUMNS_SQL} FROM ticks
"""


def load_tick_files(
    spark: SparkSession, data_dir: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Load all staged JSON Lines files in a single batch and return the full history."""
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(spark)
    history = sandbox.with_history(dataset.history)
    staging_dir = sandbox.stage(dataset.table("tick_files"), "json")
    tick_load.load_tick_files([staging_dir], history, sandbox.lake.snapshot, load_time)
    return history.read()


ENVELOPE_STATUSES_SQL = f"""
WITH {sql.FILE_TICKS}, {sql.QUEUED},
named AS (
    SELECT DISTINCT envelope_id, file_id
    FROM announced LEFT JOIN tick_files USING (bucket_name, object_key)
), failed AS (SELECT envelope_id FROM named WHERE file_id IS NULL),
lines AS (FROM named ANTI JOIN failed USING (envelope_id) JOIN typed USING (file_id)),
counts AS (
    SELECT envelope_id, {_QUALITY_COUNTS_SQL}
    FROM queue_envelopes LEFT JOIN lines USING (envelope_id) GROUP BY ALL
)
SELECT *, CASE WHEN envelope_id IN (FROM failed) THEN 'failed'
    WHEN envelope_id NOT IN (SELECT envelope_id FROM named) THEN 'no_messages'
    ELSE {sql.STATUS} END AS status
FROM counts
"""


def load_ticks_from_queue(
    spark: SparkSession, data_dir: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the files referenced by queue envelopes and return counts and status per envelope."""
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(spark)
    history = sandbox.with_history(dataset.history)
    snapshot = sandbox.lake.snapshot
    refresh_snapshot(history, snapshot, load_time)
    envelopes = dataset.table("queue_envelopes")
    store = make_table_store(dataset.raw("tick_files"))
    return announced_loads.load_ticks_from_queue(
        envelopes, store, history, snapshot, load_time
    )


TICK_FILE_COUNTS_SQL = f"""
WITH {sql.FILE_TICKS},
counts AS (SELECT file_id, {_QUALITY_COUNTS_SQL} FROM tick_files LEFT JOIN typed USING (file_id) GROUP BY ALL)
SELECT *, {sql.STATUS} AS status FROM counts
"""


def load_ticks_per_file(
    spark: SparkSession, data_dir: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Load each staged JSON Lines file and return counts and status per file."""
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(spark)
    history = sandbox.with_history(dataset.history)
    staging_dir = sandbox.stage(dataset.table("tick_files"), "json")
    report = tick_load.load_each_file(
        [staging_dir], history, sandbox.lake.snapshot, load_time
    )
    return report.select(
        sandbox.file_id(col("file_path")), *report.drop("file_path").columns
    )


TICK_BATCH_COUNTS_SQL = f"""
WITH {sql.RAW_TICKS},
counts AS (SELECT batch_id, {_QUALITY_COUNTS_SQL} FROM (SELECT *, line_no AS line FROM typed) GROUP BY ALL)
SELECT *, {sql.STATUS} AS status FROM counts
"""


def tick_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks that a load would reject and append for each raw batch."""
    return tick_report(
        cast_ticks(Dataset(spark, data_dir).raw("raw_ticks")), ["batch_id"]
    )


VALID_BATCH_TICKS_SQL = f"""
WITH {sql.RAW_TICKS}, {sql.VALID_BATCHES} SELECT {_HISTORY_COLUMNS_SQL} FROM flawless
"""


def load_ticks_strict(
    spark: SparkSession, data_dir: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Load only fully valid raw batches into a new history table and return it."""
    raw_ticks = Dataset(spark, data_dir).raw("raw_ticks")
    sandbox = Sandbox(spark)
    rejected_batches = tick_load.rejected_batches_table(spark, sandbox.path("refusals"))
    tick_load.load_ticks_strict(
        raw_ticks, sandbox.lake.history, rejected_batches, load_time
    )
    return sandbox.lake.history.read()


EXTRA_FIELDS_SQL = f"""
WITH {sql.FILE_TICKS},
named AS (
    SELECT *, [name FOR name IN json_keys(doc)
        IF name NOT IN ('symbol', 'price', 'produced_at') AND (doc ->> name) IS NOT NULL] AS names
    FROM ticks
)
SELECT symbol, price, produced_at, field_name, doc ->> field_name AS field_text
FROM (SELECT *, unnest(if(names = [], [NULL], names)) AS field_name FROM named)
"""


def load_ticks_with_extra_fields(
    spark: SparkSession, data_dir: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Load tick files, keeping unknown fields, and return a row per stored tick and extra field."""
    sandbox = Sandbox(spark)
    staging_dir = sandbox.stage(Dataset(spark, data_dir).table("tick_files"), "json")
    raw_ticks = tick_files.parse_ticks_with_extras(
        tick_files.read_tick_lines(spark, [staging_dir])
    )
    history = Table(
        spark, sandbox.path("history"), HISTORY_WITH_EXTRAS_SCHEMA, "p_year"
    )
    tick_load.append_ticks(raw_ticks, history, load_time)
    extra_fields = explode_outer("extra_fields").alias("field_name", "field_text")
    return history.read().select(*TICK_COLUMNS, extra_fields)


REJECTED_TICKS_SQL = f"""
WITH {sql.RAW_TICKS}
SELECT batch_id, line_no, r.symbol, r.price, r.produced_at,
    if(t.price IS NULL, 'bad_price', 'bad_time') AS reason
FROM raw_ticks r JOIN typed t USING (batch_id, line_no)
WHERE t.price IS NULL OR t.produced_at IS NULL
"""


def quarantine_bad_ticks(
    spark: SparkSession, data_dir: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Load valid ticks into a new history table, then return the quarantined invalid ticks."""
    raw_ticks = Dataset(spark, data_dir).raw("raw_ticks")
    sandbox = Sandbox(spark)
    tick_quarantine = quarantine.tick_quarantine_table(
        spark, sandbox.path("quarantine")
    )
    quarantine.load_ticks_with_quarantine(
        raw_ticks, sandbox.lake.history, tick_quarantine, load_time
    )
    return tick_quarantine.read().drop("received_at")


def _parse_fallback_timestamp_sql(text: str) -> str:
    formats = [
        date_fmt + time_fmt
        for date_fmt in ("%m/%d/%Y", "%d-%m-%Y", "%Y%m%d")
        for time_fmt in ("", " %X")
    ]
    return rf"""if(
        regexp_full_match({text}, ' *(\d\d[/-]\d\d[/-]\d{{4}}|\d{{8}})( \d\d:\d\d:\d\d)? *'),
        try_strptime(trim({text}), {formats}), NULL)"""


RESCUED_ROWS_SQL = f"""
WITH {sql.RAW_CLOSES},
rescued_closes AS (
    SELECT company, {sql.parse_price_sql("close_price")} AS price,
        ({_parse_fallback_timestamp_sql("price_date")})::DATE AS close_date
    FROM raw_daily_prices
), rescued AS (
    SELECT 'stream_prices_history' AS table_name, symbol, {sql.parse_price_sql("price")} AS price,
        {_parse_fallback_timestamp_sql("produced_at")} AS event_at
    FROM raw_ticks
    UNION ALL
    SELECT 'price_by_date', company, price, close_date::TIMESTAMP FROM rescued_closes i
    WHERE {sql.IS_NOT_STORED} AND NOT EXISTS (
        FROM incoming f
        WHERE f.company IS NOT DISTINCT FROM i.company AND f.close_date = i.close_date)
)
SELECT *, year(event_at)::INT AS p_year FROM rescued
WHERE price IS NOT NULL AND event_at IS NOT NULL
"""


def reload_quarantined_rows(
    spark: SparkSession,
    data_dir: str,
    formats: Sequence[str] = FALLBACK_TIME_FORMATS,
    load_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load both raw feeds, retry quarantined rows with ``formats``, and return the recovered rows."""
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(spark)
    history = sandbox.with_history(dataset.history)
    daily = sandbox.with_daily(dataset.daily)
    tick_quarantine = quarantine.tick_quarantine_table(spark, sandbox.path("bad_ticks"))
    daily_quarantine = quarantine.daily_quarantine_table(
        spark, sandbox.path("bad_closes")
    )
    quarantine.load_ticks_with_quarantine(
        dataset.raw("raw_ticks"), history, tick_quarantine, load_time
    )
    quarantine.load_daily_with_quarantine(
        dataset.raw("raw_daily_prices"), daily, daily_quarantine
    )

    ticks = quarantine.reload_ticks(
        tick_quarantine, history, sandbox.lake.snapshot, load_time, formats
    )
    closes = quarantine.reload_closes(daily_quarantine, daily, formats)
    close_timestamp = col("close_date").cast("timestamp_ntz")
    return (
        ticks.select(lit(lake.HISTORY_TABLE_NAME), *TICK_COLUMNS, "p_year")
        .union(
            closes.select(
                lit(lake.DAILY_TABLE_NAME),
                "company",
                "close_price",
                close_timestamp,
                "p_year",
            )
        )
        .toDF("table_name", "symbol", "price", "event_at", "p_year")
    )


def read_unframed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row per tick file fragment, including JSON objects concatenated without newlines."""
    files = Dataset(spark, data_dir).raw("tick_files").select("file_id", "file_text")
    fragments = cast_ticks(tick_files.parse_unframed_files(files))
    return fragments.select(
        "file_id", "piece_no", (~col("well_formed")).alias("malformed"), *TICK_COLUMNS
    )


SNAPSHOT_AFTER_LOAD_SQL = f"""
WITH {sql.RAW_TICKS},
history AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS history_rows
    FROM (FROM stream_prices_history UNION ALL SELECT {_HISTORY_COLUMNS_SQL} FROM ticks)
)
SELECT symbol, price, produced_at, history_rows
FROM history WHERE p_year = year(produced_at) QUALIFY {sql.IS_LATEST}
"""


def resume_tick_load(
    spark: SparkSession, data_dir: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Simulate a tick load interrupted after its append, then retry it with the same load ID.

    Return the final snapshot with each symbol's history row count in ``history_rows``.
    """
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(spark)
    history = sandbox.with_history(dataset.history)
    snapshot = sandbox.lake.snapshot
    refresh_snapshot(history, snapshot, load_time)
    raw_ticks = dataset.raw("raw_ticks")
    load_id = LoadId("raw_ticks")
    tick_load.append_ticks(raw_ticks, history, load_time, load_id)
    tick_load.load_ticks(raw_ticks, history, snapshot, load_time, load_id)
    row_counts = count_duplicates(history.read(), ["symbol"], "history_rows")
    return join_null_safe(snapshot.read().select(*TICK_COLUMNS), row_counts, ["symbol"])


SNAPSHOT_WITH_HISTORY_TOTALS_SQL = f"""
WITH {sql.RAW_TICKS},
history AS (
    SELECT *, count(*) OVER same AS history_rows, sum(price) OVER same::DECIMAL(38, 0) AS price_sum
    FROM (FROM stream_prices_history UNION ALL SELECT {_HISTORY_COLUMNS_SQL} FROM ticks)
    WINDOW same AS (PARTITION BY symbol)
)
SELECT symbol, price, produced_at, history_rows, price_sum
FROM history WHERE p_year = year(produced_at) QUALIFY {sql.IS_LATEST}
"""


def load_ticks_concurrently(
    spark: SparkSession, data_dir: str, loaders: int = 4, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Shard raw batches across concurrent loaders and return the snapshot with history totals."""
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(spark)
    history = sandbox.with_history(dataset.history)
    snapshot = sandbox.lake.snapshot
    refresh_snapshot(history, snapshot, load_time)
    raw_ticks = dataset.raw("raw_ticks")
    shard_id = pmod(xxhash64("batch_id"), lit(loaders))
    shards = {f"loader {i}": raw_ticks.filter(shard_id == i) for i in range(loaders)}
    tick_load.load_concurrently(
        shards, history, snapshot, load_time, max_loaders=loaders
    )
    totals = (
        history.read()
        .groupBy("symbol")
        .agg(
            count("*").alias("history_rows"),
            F.sum(widen_to_decimal("price")).alias("price_sum"),
        )
    )
    return join_null_safe(snapshot.read().select(*TICK_COLUMNS), totals, ["symbol"])


TICKS_MISSING_FROM_HISTORY_SQL = f"""
WITH {sql.RECORD_TICKS}
SELECT symbol, price, produced_at, count(record_id) AS in_stream, count(p_year) AS in_history,
    in_stream - in_history AS appended
FROM (FROM ticks UNION ALL BY NAME FROM stream_prices_history)
GROUP BY symbol, price, produced_at HAVING in_stream > in_history
"""


def replay_missing_ticks(
    spark: SparkSession, data_dir: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill ticks missing from the history using retained stream records and return them."""
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(spark)
    history = sandbox.with_history(dataset.history)
    records = spread(dataset.records)
    return corrections.replay_missing_ticks(
        records, history, sandbox.lake.snapshot, load_time
    )
