"""Data quality reports for the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.analytics import audits, gaps
from pricelake.queries import shared_sql as sql
from pricelake.queries.dataset import Dataset

FAULT_COUNTS_SQL = """
SELECT table_name, p_year, count(*) AS row_count, count(*) - count(symbol) AS null_symbols,
    count(*) - count(price) AS null_prices, count(*) FILTER (price <= 0) AS nonpositive_prices,
    count(*) FILTER (p_year != year(produced_at)) AS wrong_year,
    count(*) - count(DISTINCT (symbol, price, produced_at)) AS surplus_rows
FROM (
    SELECT 'stream_prices_history' AS table_name, symbol, price, produced_at, p_year
    FROM stream_prices_history
    UNION ALL SELECT 'price_by_date', company, close_price, close_date, p_year FROM price_by_date
) GROUP BY ALL
"""


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per year partition in the daily and history tables."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_tables(dataset.daily, dataset.history)


REPEATED_KEYS_SQL = """
SELECT company, close_date, count(*) AS row_count, count(*) - count(close_price) AS null_prices,
    count(DISTINCT close_price) AS distinct_prices, min(close_price) AS low_price,
    max(close_price) AS high_price, count(DISTINCT close_price) > 1 AS conflicting
FROM price_by_date GROUP BY company, close_date HAVING count(*) > 1
"""


def daily_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the daily table."""
    return audits.find_daily_key_conflicts(Dataset(spark, data_dir).daily)


FILLED_SERIES_SQL = f"""
WITH {sql.CLOSES},
spans AS (SELECT company, min(close_date) AS since, max(close_date) AS till FROM closes GROUP BY 1),
wanted AS (
    SELECT company, close_date
    FROM spans JOIN (SELECT DISTINCT close_date FROM closes) ON close_date BETWEEN since AND till
)
SELECT w.company, w.close_date, close_price, c.close_date AS source_date,
    c.close_date != w.close_date AS filled
FROM wanted w ASOF JOIN closes c ON w.company = c.company AND w.close_date >= c.close_date
"""


def fill_daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each company's closes over missing trading days."""
    return gaps.fill_daily_gaps(Dataset(spark, data_dir).closes)


MISSING_RUNS_SQL = f"""
SELECT company, min(close_date) AS gap_start, max(close_date) AS gap_end, count(*) AS missing_days
FROM ({FILLED_SERIES_SQL}) WHERE filled GROUP BY company, source_date
"""


def daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ranges of consecutive trading days on which a company's close is missing."""
    return gaps.find_daily_gaps(Dataset(spark, data_dir).closes)


CLOSES_BESIDE_LAST_TICKS_SQL = f"""
WITH {sql.LAST_OF_DAY},
closes AS (
    SELECT company AS symbol, close_date AS price_day, max(close_price) AS close_price
    FROM price_by_date WHERE company IS NOT NULL AND close_price IS NOT NULL GROUP BY ALL
)
SELECT symbol, price_day, close_price, price AS last_price,
    CASE WHEN close_price IS NULL THEN 'no_close' WHEN price IS NULL THEN 'no_ticks'
        WHEN close_price = price THEN 'match' ELSE 'differs' END AS outcome
FROM closes FULL JOIN last_of_day USING (symbol, price_day)
WHERE price_day BETWEEN (SELECT min(price_day) FROM last_of_day)
    AND (SELECT max(price_day) FROM last_of_day)
"""


def reconcile_daily_with_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored close equals that day's last tick."""
    dataset = Dataset(spark, data_dir)
    return audits.reconcile_daily_with_ticks(dataset.daily, dataset.history)


SILENT_SYMBOLS_SQL = """
WITH ticks AS (
    SELECT symbol, max(produced_at) AS last_tick_at FROM stream_prices_history GROUP BY 1
), closes AS (
    SELECT company AS symbol, max(close_date) AS last_close_date FROM price_by_date GROUP BY 1
)
FROM (
    SELECT symbol, last_tick_at,
        ((SELECT max(etl_loading_ts)::DATE FROM stream_prices_history) - last_tick_at::DATE)::INT
            AS silent_days,
        last_close_date
    FROM ticks FULL JOIN closes USING (symbol)
) WHERE symbol IS NOT NULL AND (silent_days > 7 OR last_tick_at IS NULL)
"""


def stale_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List symbols with no ticks for more than a week, and companies with no ticks at all."""
    dataset = Dataset(spark, data_dir)
    return audits.find_stale_symbols(dataset.history, dataset.daily)


LATENESS_BY_DAY_SQL = """
SELECT etl_loading_ts::DATE AS load_day, count(DISTINCT etl_loading_ts) AS loads,
    count(*) AS tick_count, count(*) FILTER (delay > 3600e6) AS late_ticks,
    count(*) FILTER (delay < 0) AS future_ticks,
    count(*) FILTER (produced_at < reached) AS out_of_order,
    floor(max(delay) / 1e6)::BIGINT AS max_delay_seconds
FROM (
    SELECT *, epoch_us(etl_loading_ts) - epoch_us(produced_at) AS delay,
        max(produced_at) OVER (PARTITION BY symbol ORDER BY epoch_us(etl_loading_ts)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM stream_prices_history
) GROUP BY ALL
"""


def late_ticks_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and out-of-order ticks per load date."""
    return audits.count_late_ticks_by_day(Dataset(spark, data_dir).history)


SPELLING_VARIANTS_SQL = """
WITH spellings AS (
    SELECT coalesce(symbol, company) AS spelling,
        upper(replace(trim(spelling, ' '), 'ß', 'ss')) AS normal_form,
        count(symbol) AS tick_rows, count(company) AS daily_rows
    FROM (FROM stream_prices_history UNION ALL BY NAME FROM price_by_date)
    WHERE spelling IS NOT NULL GROUP BY 1
)
SELECT *, first(spelling) OVER (
    PARTITION BY normal_form ORDER BY tick_rows + daily_rows DESC, spelling) AS preferred
FROM spellings QUALIFY count(*) OVER (PARTITION BY normal_form) > 1
"""


def symbol_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List symbols stored under multiple spellings and suggest a canonical spelling for each."""
    dataset = Dataset(spark, data_dir)
    return audits.find_symbol_spelling_variants(dataset.history, dataset.daily)
