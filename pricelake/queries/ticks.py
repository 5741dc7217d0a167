"""Reports on the tick history."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.analytics import estimates, outliers, ticks
from pricelake.operators.latest import rank_by_recency
from pricelake.queries import shared_sql as sql
from pricelake.queries.dataset import Dataset

RECENCY_RANKS_SQL = f"""
WITH {sql.CORRECTLY_PARTITIONED}
SELECT symbol,
    row_number() OVER (PARTITION BY symbol ORDER BY produced_at DESC, price DESC) AS ranking,
    price, produced_at
FROM well_filed
"""


def rank_ticks_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each symbol's ticks from newest to oldest."""
    return rank_by_recency(Dataset(spark, data_dir).history)


TICK_BARS_SQL = """
SELECT symbol, bar_size, date_trunc(bar_size, produced_at) AS bar_start,
    first(price ORDER BY produced_at, price) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY produced_at, price) AS close_price,
    count(*) AS tick_count
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS bar_size FROM stream_prices_history)
WHERE symbol IS NOT NULL GROUP BY ALL
"""


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open, high, low and close (OHLC) bars per minute, hour and day."""
    return ticks.tick_bars(Dataset(spark, data_dir).history)


TIME_WEIGHTED_PRICE_SQL = """
WITH points AS (
    SELECT symbol, produced_at::DATE AS price_day, epoch_us(produced_at) AS micros,
        max(price) AS price
    FROM stream_prices_history WHERE symbol IS NOT NULL GROUP BY ALL
)
SELECT symbol, price_day, count(*) AS point_count,
    (max(micros) - min(micros)) // 1000000 AS span_seconds,
    coalesce(sum(price::HUGEINT * held) / sum(held), max(price)) AS weighted_price
FROM (
    SELECT *, lead(micros) OVER (PARTITION BY symbol, price_day ORDER BY micros) - micros AS held
    FROM points
) GROUP BY ALL
"""


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily time-weighted average price (TWAP)."""
    return ticks.time_weighted_price(Dataset(spark, data_dir).history)


TICKS_WITH_PREVIOUS_CLOSE_SQL = f"""
WITH {sql.CLOSES}
SELECT symbol, price, produced_at, close_date AS previous_date, close_price AS previous_close,
    (price::HUGEINT - close_price) / close_price AS relative_change
FROM stream_prices_history
ASOF LEFT JOIN closes ON symbol = company AND produced_at::DATE > close_date
"""


def ticks_with_previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each tick to the latest close before its date and compute the relative change."""
    dataset = Dataset(spark, data_dir)
    return ticks.ticks_with_previous_close(dataset.history, dataset.closes)


MONTH_END_PRICES_SQL = f"""
WITH {sql.CORRECTLY_PARTITIONED},
points AS (SELECT symbol, produced_at, max(price) AS price FROM well_filed GROUP BY ALL),
months AS (
    SELECT symbol, unnest(generate_series(date_trunc('month', min(produced_at)),
        (SELECT max(produced_at) FROM points), INTERVAL 1 MONTH)) AS month_start
    FROM points GROUP BY symbol
)
SELECT m.symbol, last_day(month_start) AS month_end, arg_max(price, produced_at) AS price,
    max(produced_at) AS produced_at
FROM months m JOIN points p
    ON m.symbol IS NOT DISTINCT FROM p.symbol AND produced_at::DATE <= last_day(month_start)
GROUP BY ALL
"""


def month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest price as of every month end."""
    return ticks.month_end_snapshots(Dataset(spark, data_dir).history)


SNAPSHOT_CHANGES_SQL = f"""
WITH {sql.CORRECTLY_PARTITIONED},
shown AS (
    SELECT symbol, etl_loading_ts, max({{'moment': produced_at, 'price': price}})
        OVER (PARTITION BY symbol ORDER BY etl_loading_ts) AS tick
    FROM well_filed
)
SELECT symbol, valid_from, lead(valid_from) OVER changes AS valid_to, tick.price AS price,
    tick.moment AS produced_at, lag(tick.price) OVER changes AS previous_price
FROM (SELECT symbol, tick, min(etl_loading_ts) AS valid_from FROM shown GROUP BY ALL)
WINDOW changes AS (PARTITION BY symbol ORDER BY valid_from)
"""


def snapshot_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of the latest-price snapshot across loads."""
    return ticks.snapshot_change_log(Dataset(spark, data_dir).history)


def clip_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove price outliers per symbol and month, and summarise the remaining ticks."""
    return outliers.clip_price_outliers(Dataset(spark, data_dir).history)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles, including the median, per symbol and year."""
    return estimates.estimate_price_quantiles(Dataset(spark, data_dir).history)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol and tick counts per day, month and year."""
    return estimates.estimate_distinct_counts(Dataset(spark, data_dir).history)


def approx_load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of the delay between event time and load time."""
    return estimates.estimate_load_delay_quantiles(Dataset(spark, data_dir).history)


BUSIEST_SYMBOLS_SQL = """
SELECT symbol, count(*) AS estimated_ticks, (sum(count(*)) OVER ())::BIGINT AS total_ticks
FROM stream_prices_history WHERE symbol IS NOT NULL GROUP BY symbol
QUALIFY estimated_ticks * 100 >= total_ticks
"""


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: symbols that account for at least 1% of ticks."""
    return estimates.find_heavy_hitter_symbols(Dataset(spark, data_dir).history)
