"""Streaming jobs over ticks. Each is stopped halfway and resumed from its checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators.bars import BAR_VALUE_COLUMNS
from pricelake.operators.cleaning import cast_ticks
from pricelake.plans.snapshot import rebuild_snapshot
from pricelake.queries import shared_sql as sql
from pricelake.queries.dataset import Dataset
from pricelake.queries.sandbox import RUN_TIME, Sandbox
from pricelake.sources.objects import make_table_store
from pricelake.sources.records import decode_records
from pricelake.streaming import alerts, last_batch, loads, summaries
from pricelake.streaming.delivery_check import DeliveryCheck
from pricelake.streaming.queue_consumer import QueueConsumer

# A replayed batch spans weeks, so its tables are partitioned by month rather than by day.
_REPLAY_PERIOD = "month"

STREAMED_HISTORY_SQL = f"""
WITH {sql.FILE_TICKS} SELECT symbol, price, produced_at, year(produced_at)::INT AS p_year FROM ticks
"""


def stream_ticks_to_history(
    spark: SparkSession, data_dir: str, max_files: int = 10_000
) -> DataFrame:
    """Stream tick files, at most ``max_files`` per micro-batch, and return the new history."""
    sandbox = Sandbox(spark)
    history_table = sandbox.lake.history
    sandbox.replay_files(
        Dataset(spark, data_dir).table("tick_files"),
        "json",
        lambda input_dir: loads.stream_tick_files(
            input_dir, history_table, sandbox.schedule, max_files=max_files
        ),
    )
    return history_table.read().drop("etl_loading_ts")


DISTINCT_TICKS_SQL = f"""
WITH {sql.RAW_TICKS}
SELECT DISTINCT symbol, price, produced_at, year(produced_at)::INT AS p_year FROM ticks
"""


def stream_distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw tick stream into a new history table and return the table."""
    sandbox = Sandbox(spark)
    sandbox.replay(
        lambda raw_df: loads.stream_distinct_ticks(
            raw_df, sandbox.lake.history, sandbox.schedule
        ),
        received_at=Dataset(spark, data_dir).table("raw_ticks"),
    )
    return sandbox.lake.history.read().drop("etl_loading_ts", "event_day")


LATEST_OF_STORED_AND_RAW_SQL = f"""
WITH {sql.RAW_TICKS}, {sql.CORRECTLY_PARTITIONED}
SELECT symbol, price, produced_at FROM (FROM well_filed UNION ALL BY NAME FROM ticks)
QUALIFY {sql.IS_LATEST}
"""


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the latest-price snapshot from history, update it from the stream and return it."""
    data = Dataset(spark, data_dir)
    sandbox = Sandbox(spark)
    snapshot_table = sandbox.lake.snapshot
    rebuild_snapshot(data.history, snapshot_table, RUN_TIME)
    sandbox.replay(
        lambda raw_df: loads.stream_latest_prices(
            raw_df, snapshot_table, sandbox.schedule
        ),
        received_at=data.table("raw_ticks"),
    )
    return snapshot_table.read().drop("etl_loading_ts")


LAST_VALID_BATCH_SQL = f"""
WITH {sql.RAW_TICKS}, {sql.VALID_BATCHES}
SELECT symbol, price, produced_at, year(produced_at)::INT AS p_year FROM flawless
WHERE batch_id = (SELECT last(batch_id ORDER BY received_at, batch_id) FROM flawless)
"""


def stream_last_batch_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a snapshot with each fully valid raw batch and return the final snapshot."""
    sandbox = Sandbox(spark)
    snapshot_table = last_batch.get_last_batch_table(spark, sandbox.path("last_batch"))
    sandbox.replay(
        lambda raw_df: last_batch.stream_last_batch(
            raw_df, snapshot_table, sandbox.schedule
        ),
        batch_id=Dataset(spark, data_dir).table("raw_ticks"),
    )
    return snapshot_table.read().drop("etl_loading_ts")


FIVE_MINUTE_BARS_SQL = f"""
WITH {sql.RECORD_TICKS}
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, produced_at) AS bar_start,
    first(price ORDER BY produced_at, price) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY produced_at, price) AS close_price,
    count(*) AS tick_count
FROM ticks WHERE symbol IS NOT NULL GROUP BY ALL
"""


def stream_tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the tick stream into five-minute OHLC bars."""
    sandbox = Sandbox(spark)
    bars = summaries.LiveBars(spark, sandbox.path("bars"), _REPLAY_PERIOD)
    sandbox.replay(
        lambda records_df: bars.start(decode_records(records_df), sandbox.schedule),
        arrived_at=Dataset(spark, data_dir).records,
    )
    return bars.table.read().select("symbol", "bar_start", *BAR_VALUE_COLUMNS)


SLIDING_AVERAGES_SQL = f"""
WITH {sql.RAW_TICKS}
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, produced_at) - to_minutes(back) AS period_start,
    count(*) AS tick_count, avg(price) AS mean_price
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM ticks) WHERE symbol IS NOT NULL GROUP BY ALL
"""


def stream_sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean prices over fifteen-minute windows that slide every five minutes."""
    sandbox = Sandbox(spark)
    averages = summaries.SlidingAverages(
        spark, sandbox.path("averages"), _REPLAY_PERIOD
    )
    sandbox.replay(
        lambda raw_df: averages.start(cast_ticks(raw_df), sandbox.schedule),
        received_at=Dataset(spark, data_dir).table("raw_ticks"),
    )
    return averages.table.read().drop("price_sum", "period")


FEED_SESSIONS_SQL = f"""
WITH {sql.RAW_TICKS},
paused AS (
    SELECT *, produced_at - INTERVAL 300 SECOND
        > lag(produced_at) OVER (PARTITION BY symbol ORDER BY produced_at) AS after_pause
    FROM ticks WHERE symbol IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause)
        OVER (PARTITION BY symbol ORDER BY produced_at) AS session_no
    FROM paused
)
SELECT symbol, min(produced_at) AS first_at, max(produced_at) AS last_at, count(*) AS tick_count,
    min(price) AS low_price, max(price) AS high_price
FROM numbered GROUP BY symbol, session_no
"""


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the tick stream into session windows for each symbol."""
    sandbox = Sandbox(spark)
    sessions = summaries.FeedSessions(spark, sandbox.path("sessions"), _REPLAY_PERIOD)
    sandbox.replay(
        lambda raw_df: sessions.start(cast_ticks(raw_df), sandbox.schedule),
        received_at=Dataset(spark, data_dir).table("raw_ticks"),
    )
    return sessions.table.read().drop("period")


HOURLY_FEED_COUNTS_SQL = f"""
WITH {sql.RECORD_TICKS}
SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS record_count,
    sum(octet_length(payload))::BIGINT AS payload_bytes,
    count(*) FILTER (NOT well_formed) AS malformed,
    count(*) FILTER (well_formed AND price IS NULL) AS bad_price,
    count(price) FILTER (produced_at IS NULL) AS bad_time,
    count(price) FILTER (produced_at IS NOT NULL) AS accepted,
    count(price) FILTER (arrived_at > produced_at + INTERVAL 300 SECOND) AS late
FROM typed GROUP BY ALL
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics for stream volume, invalid records and late ticks."""
    sandbox = Sandbox(spark)
    health = summaries.FeedHealth(spark, sandbox.path("health"), _REPLAY_PERIOD)
    sandbox.replay(
        lambda records_df: health.start(decode_records(records_df), sandbox.schedule),
        arrived_at=Dataset(spark, data_dir).records,
    )
    return health.table.read().drop("period")


BAND_ALERTS_SQL = f"""
WITH {sql.RECORD_TICKS}, {sql.CLOSES}
SELECT record_id, symbol, price, produced_at, close_price AS previous_close,
    if(price > close_price, 'above', 'below') AS direction
FROM ticks ASOF JOIN closes ON symbol = company AND produced_at::DATE > close_date
WHERE abs(price::HUGEINT - close_price) * 10 > close_price
"""


def stream_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each tick that deviates from the previous close by more than 10%."""
    data = Dataset(spark, data_dir)
    sandbox = Sandbox(spark)
    alert_table = alerts.get_band_alert_table(spark, sandbox.path("alerts"))
    sandbox.replay(
        lambda records_df: alerts.stream_band_alerts(
            records_df, lambda: data.daily, alert_table, sandbox.schedule
        ),
        arrived_at=data.records,
    )
    return alert_table.read()


PRICE_JUMPS_SQL = f"""
WITH {sql.RECORD_TICKS},
compared AS (
    SELECT *, max({{'moment': produced_at, 'price': price}}) OVER (
        PARTITION BY symbol ORDER BY arrived_at, record_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
    FROM ticks WHERE symbol IS NOT NULL
)
SELECT record_id, symbol, price, produced_at, previous.price AS previous_price,
    previous.moment AS previous_at
FROM compared
WHERE produced_at > previous.moment
    AND abs(price::HUGEINT - previous.price) * 10 > abs(previous.price::HUGEINT)
"""


def stream_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each new tick that moves its symbol's price by more than 10%."""
    sandbox = Sandbox(spark)
    alert_table = alerts.get_jump_alert_table(spark, sandbox.path("alerts"))
    sandbox.replay(
        lambda records_df: alerts.stream_price_jumps(
            records_df, sandbox.lake.snapshot, alert_table, sandbox.schedule
        ),
        arrived_at=Dataset(spark, data_dir).records,
    )
    return alert_table.read()


DELIVERY_VERDICTS_SQL = f"""
WITH {sql.RECORD_TICKS}
SELECT record_id, t.symbol, arrived_at, min(etl_loading_ts) AS loaded_at,
    count(etl_loading_ts) > 0 AS delivered
FROM ticks t LEFT JOIN stream_prices_history h
    ON h.symbol IS NOT DISTINCT FROM t.symbol AND h.price = t.price
    AND h.produced_at = t.produced_at
    AND etl_loading_ts BETWEEN arrived_at AND arrived_at + INTERVAL 1 HOUR
GROUP BY ALL
"""


def stream_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each valid record was loaded into the history within an hour of arrival."""
    data = Dataset(spark, data_dir)
    sandbox = Sandbox(spark)
    check = DeliveryCheck(spark, sandbox.path("check"), _REPLAY_PERIOD)
    sandbox.replay(
        lambda records_df, history_df: check.start(
            records_df, history_df, sandbox.schedule
        ),
        arrived_at=data.records,
        etl_loading_ts=data.history,
    )
    return check.verdicts.read().select(
        "record_id", "symbol", "arrived_at", "loaded_at", "delivered"
    )


MESSAGE_OUTCOMES_SQL = f"""
WITH {sql.FILE_TICKS}, {sql.QUEUED},
named AS (
    SELECT DISTINCT envelope_id, message_no, received_at, file_id
    FROM announced JOIN queue_envelopes USING (envelope_id)
    LEFT JOIN tick_files USING (bucket_name, object_key)
), judged AS (
    SELECT envelope_id, message_no, bool_or(file_id IS NULL) AS is_dead FROM named GROUP BY ALL
), loaders AS (
    FROM named JOIN judged USING (envelope_id, message_no) WHERE NOT is_dead
    QUALIFY 1 = rank() OVER (PARTITION BY file_id ORDER BY received_at, envelope_id, message_no)
), loads AS (
    SELECT envelope_id, message_no, count(doc) AS ticks, sum(len([
        name FOR name IN list_distinct(json_keys(doc))
        IF name NOT IN ('symbol', 'price', 'produced_at') AND (doc ->> name) IS NOT NULL
    ])) AS extras
    FROM loaders LEFT JOIN ticks USING (file_id) GROUP BY ALL
)
SELECT envelope_id, message_no,
    CASE WHEN is_dead IS NULL THEN 'skipped' WHEN is_dead THEN 'dead'
        WHEN ticks IS NULL THEN 'repeat' ELSE 'loaded' END AS outcome,
    coalesce(ticks, 0) AS records_appended, coalesce(extras, 0)::BIGINT AS extra_values
FROM ({sql.QUEUE_BODIES})
LEFT JOIN judged USING (envelope_id, message_no) LEFT JOIN loads USING (envelope_id, message_no)
"""


def stream_queue_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each queued file once, dead-letter bad messages and return each message's outcome."""
    data = Dataset(spark, data_dir)
    sandbox = Sandbox(spark)
    consumer = QueueConsumer(spark, sandbox.path("queue"))
    lake = sandbox.lake
    object_store = make_table_store(data.raw("tick_files"))
    sandbox.replay(
        lambda queue_df: consumer.start(
            queue_df, object_store, lake.history, lake.snapshot, sandbox.schedule
        ),
        received_at=data.table("queue_envelopes"),
    )
    return consumer.outcomes.read()
