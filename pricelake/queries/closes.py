"""Reports on daily closing prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricelake.analytics import (
    correlation,
    market,
    momentum,
    performance,
    splits,
    trends,
    value_at_risk,
)
from pricelake.operators import closes
from pricelake.queries import shared_sql as sql
from pricelake.queries.dataset import Dataset
from pricelake.queries.sandbox import Sandbox

PERIOD_PERFORMANCE_SQL = """
SELECT company, count(*) AS close_count, min(close_date) AS first_date,
    arg_min(close_price, close_date) AS first_price, max(close_date) AS last_date,
    arg_max(close_price, close_date) AS last_price, last_price / first_price - 1 AS period_return
FROM (
    SELECT company, close_date, max(close_price) AS close_price FROM price_by_date
    WHERE company IS NOT NULL AND close_price > 0 AND p_year IN (2023, 2024)
        AND close_date BETWEEN DATE '2023-10-01' AND DATE '2024-09-30'
    GROUP BY ALL
) GROUP BY company
"""


def period_performance(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 10, 1),
    last_day: date = date(2024, 9, 30),
) -> DataFrame:
    """Compute each company's return over a date range from the year-partitioned daily table."""
    daily = Sandbox(spark).with_daily(Dataset(spark, data_dir).daily)
    return performance.period_performance(daily.read(), first_day, last_day)


DAILY_RETURNS_SQL = f"""
WITH {sql.CLOSES}
SELECT *, close_price - previous_price AS price_change,
    price_change / previous_price AS daily_return
FROM moves
"""


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's close-to-close price changes and returns."""
    return closes.daily_returns(Dataset(spark, data_dir).closes)


MOVING_AVERAGE_CROSSOVERS_SQL = f"""
WITH {sql.CLOSES},
sums AS (
    SELECT *, if(count(*) OVER last_20 = 20, sum(close_price) OVER last_20, NULL) AS sum_20,
        if(count(*) OVER last_50 = 50, sum(close_price) OVER last_50, NULL) AS sum_50,
        (sum_20 * 50 > sum_50 * 20)::INT AS above
    FROM closes
    WINDOW last_20 AS (PARTITION BY company ORDER BY close_date ROWS 19 PRECEDING),
        last_50 AS (PARTITION BY company ORDER BY close_date ROWS 49 PRECEDING)
)
SELECT company, close_date, sum_20 / 20 AS average_20, sum_50 / 50 AS average_50,
    CASE above - lag(above) OVER (PARTITION BY company ORDER BY close_date)
        WHEN 1 THEN 'up' WHEN -1 THEN 'down' END AS crossing
FROM sums
"""


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20-period and 50-period moving averages and their crossovers."""
    return trends.moving_average_crossovers(Dataset(spark, data_dir).closes)


EXPONENTIAL_AVERAGES_SQL = f"""
WITH RECURSIVE {sql.CLOSES},
averages AS (
    SELECT company, close_date, close_price, close_price::DOUBLE AS ema_12,
        close_price::DOUBLE AS ema_26
    FROM moves WHERE previous_date IS NULL
    UNION ALL
    SELECT m.company, m.close_date, m.close_price, 2 / 13 * m.close_price + 11 / 13 * ema_12,
        2 / 27 * m.close_price + 25 / 27 * ema_26
    FROM averages a JOIN moves m ON m.company = a.company AND m.previous_date = a.close_date
)
FROM averages
"""


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exponential moving averages with spans 12 and 26 over each company's full series."""
    return trends.exponential_averages(Dataset(spark, data_dir).closes)


ROLLING_VOLATILITY_SQL = f"""
WITH {sql.CLOSES}
SELECT company, close_date, min(previous_date) OVER last_20 AS since_date,
    stddev_samp(log_return) OVER last_20 * sqrt(252) AS volatility
FROM returns WINDOW last_20 AS (PARTITION BY company ORDER BY close_date ROWS 19 PRECEDING)
QUALIFY count(*) OVER last_20 = 20
"""


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's annualised volatility over a rolling window of 20 returns."""
    return trends.rolling_volatility(Dataset(spark, data_dir).closes)


TRAILING_HIGH_LOW_SQL = f"""
WITH {sql.CLOSES}
SELECT *, greatest(close_price, max(close_price) OVER earlier) AS high_52w,
    least(close_price, min(close_price) OVER earlier) AS low_52w,
    coalesce(close_price > max(close_price) OVER earlier, false) AS new_high,
    coalesce(close_price < min(close_price) OVER earlier, false) AS new_low
FROM closes
WINDOW earlier AS (PARTITION BY company ORDER BY close_date
    RANGE BETWEEN INTERVAL 363 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""


def trailing_year_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the trailing 52-week high and low to each close, and flag new highs and lows."""
    return trends.trailing_high_low(Dataset(spark, data_dir).closes)


PRICE_STREAKS_SQL = f"""
WITH {sql.CLOSES},
runs AS (
    SELECT *, sign(close_price - previous_price) AS way,
        row_number() OVER (PARTITION BY company ORDER BY close_date)
        - row_number() OVER (PARTITION BY company, way ORDER BY close_date) AS run
    FROM returns
)
SELECT company, min(close_date) AS start_date, max(close_date) AS end_date,
    if(way > 0, 'up', 'down') AS direction, count(*) AS moves,
    arg_min(previous_price, close_date) AS from_price, arg_max(close_price, close_date) AS to_price
FROM runs WHERE way != 0 GROUP BY company, way, run HAVING count(*) >= 3
"""


def price_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of three or more consecutive rising or falling closes."""
    return trends.price_streaks(Dataset(spark, data_dir).closes)


MAX_DRAWDOWN_SQL = f"""
WITH {sql.CLOSES},
falls AS (
    SELECT *, max(close_price) OVER (PARTITION BY company ORDER BY close_date) AS peak FROM closes
), worst AS (
    SELECT company, peak, 1 - close_price / peak AS max_drawdown,
        if(close_price < peak, close_date, NULL) AS trough_date
    FROM falls
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY close_price / peak, close_date) = 1
)
SELECT company, max_drawdown,
    min(close_date) FILTER (close_price = peak AND close_date < trough_date) AS peak_date,
    trough_date,
    min(close_date) FILTER (close_price >= peak AND close_date > trough_date) AS recovery_date
FROM worst JOIN closes USING (company) GROUP BY ALL
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's maximum drawdown and its recovery date."""
    return performance.max_drawdown(Dataset(spark, data_dir).closes)


PRICE_SUMMARY_SQL = f"""
WITH {sql.CLOSES}
SELECT company,
    CASE grouping(close_year, close_month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END
        AS grain,
    close_year, close_month, count(*) AS close_count,
    arg_min(close_price, close_date) AS first_price, arg_max(close_price, close_date) AS last_price,
    min(close_price) AS low_price, max(close_price) AS high_price, avg(close_price) AS mean_price
FROM (
    SELECT *, year(close_date)::INT AS close_year, month(close_date)::INT AS close_month FROM closes
) GROUP BY company, ROLLUP (close_year, close_month)
"""


def price_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each company's closes by month, by year and over all time."""
    return performance.price_summary_rollup(Dataset(spark, data_dir).closes)


TOP_MOVERS_SQL = f"""
WITH {sql.CLOSES}
SELECT close_date, if(close_price > previous_price, 'gainer', 'loser') AS side,
    CAST(row_number() OVER (PARTITION BY close_date, side ORDER BY abs(daily_return) DESC, company)
        AS INT) AS place,
    company, close_price, daily_return
FROM returns WHERE close_price != previous_price QUALIFY place <= 5
"""


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading day's five biggest gainers and five biggest losers."""
    return market.top_daily_movers(Dataset(spark, data_dir).closes)


MARKET_INDEX_SQL = f"""
WITH {sql.CLOSES}
SELECT close_date, count(*) FILTER (close_price > previous_price) AS risers,
    count(*) FILTER (close_price < previous_price) AS fallers,
    count(*) FILTER (close_price = previous_price) AS unchanged, avg(daily_return) AS mean_return,
    100 * product(1 + avg(daily_return)) OVER (ORDER BY close_date) AS index_level
FROM returns GROUP BY close_date
"""


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an equal-weighted index of all companies, with daily advance and decline counts."""
    return market.compute_market_index(Dataset(spark, data_dir).closes)


CORRELATED_PAIRS_SQL = f"""
WITH {sql.CLOSES}
SELECT a.company AS company_a, b.company AS company_b, count(*) AS shared_days,
    corr(a.log_return, b.log_return) AS correlation
FROM returns a JOIN returns b ON a.close_date = b.close_date AND a.company < b.company
GROUP BY ALL
HAVING shared_days >= 60 AND correlation >= 0.8
    AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
"""


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of companies with a strong positive correlation in daily returns."""
    return correlation.find_correlated_pairs(Dataset(spark, data_dir).closes)


COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE {sql.CLOSES},
links AS (
    SELECT unnest([company_a, company_b]) AS here, unnest([company_b, company_a]) AS there
    FROM ({CORRELATED_PAIRS_SQL})
), reached AS (
    SELECT DISTINCT company, company AS member FROM closes
    UNION SELECT company, there FROM reached JOIN links ON member = here
)
SELECT company, min(member) AS group_name, count(*) AS group_size FROM reached GROUP BY company
"""


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into connected components, using highly correlated pairs as edges."""
    return correlation.find_comovement_groups(Dataset(spark, data_dir).closes)


SPLIT_ADJUSTED_CLOSES_SQL = f"""
WITH {sql.CLOSES},
near AS (
    SELECT *, (2 * previous_price::HUGEINT + close_price) // (2 * close_price::HUGEINT) AS k,
        list(close_price::HUGEINT) OVER (
            PARTITION BY company ORDER BY close_date ROWS BETWEEN 5 PRECEDING AND 4 FOLLOWING
        ) AS ten
    FROM moves
), marked AS (
    SELECT company, close_date, close_price, if(
        close_price >= 10 AND len(ten) = 10 AND 2 * list_min(ten[:5]) >= 3 * list_max(ten[6:])
            AND 10 * abs(previous_price - k * close_price) <= k * close_price,
        k, 1)::BIGINT AS split_factor
    FROM near
)
SELECT *, close_price / coalesce(product(split_factor) OVER (
    PARTITION BY company ORDER BY close_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1)
    AS adjusted_price
FROM marked
"""


def adjust_closes_for_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stock splits, write the split-adjusted closes to a table and return its rows."""
    adjusted_table = splits.adjusted_table(
        spark, Sandbox(spark).path("adjusted_closes")
    )
    adjusted_table.replace(splits.adjust_for_splits(Dataset(spark, data_dir).closes))
    return adjusted_table.read()


MOMENTUM_PORTFOLIOS_SQL = f"""
WITH {sql.CLOSES},
months AS (
    SELECT company, date_trunc('month', close_date)::DATE AS m,
        arg_max(close_price, close_date) AS price
    FROM closes GROUP BY ALL
), members AS (
    SELECT a.company, (a.m + INTERVAL 1 MONTH)::DATE AS month_start,
        coalesce(c.price / a.price - 1, 0) AS gain,
        (5 * (row_number() OVER (PARTITION BY a.m ORDER BY a.price / b.price, a.company) - 1)
            // count(*) OVER (PARTITION BY a.m) + 1)::INT AS portfolio
    FROM months a JOIN months b ON a.company = b.company AND b.m = a.m - INTERVAL 3 MONTH
    LEFT JOIN months c ON a.company = c.company AND c.m = a.m + INTERVAL 1 MONTH
    WHERE a.m < (SELECT max(m) FROM months)
)
SELECT n.month_start, n.portfolio, count(*) AS members, count(*) - count(o.company) AS entered,
    avg(n.gain) AS mean_return,
    product(1 + avg(n.gain)) OVER (PARTITION BY n.portfolio ORDER BY n.month_start) AS growth
FROM members n LEFT JOIN members o ON n.company = o.company AND n.portfolio = o.portfolio
    AND o.month_start = n.month_start - INTERVAL 1 MONTH
GROUP BY n.month_start, n.portfolio
"""


def backtest_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies monthly into quintile portfolios by past return; track return and turnover."""
    return momentum.backtest_momentum(Dataset(spark, data_dir).closes)


VALUE_AT_RISK_SQL = f"""
WITH {sql.CLOSES},
days AS (
    SELECT close_date, row_number() OVER (ORDER BY close_date) - 1 AS n,
        close_date = max(close_date) OVER () AS is_last
    FROM closes GROUP BY close_date
), held AS (FROM closes JOIN days USING (close_date) WHERE n >= 250),
losses AS (
    SELECT h.n, -sum(h.close_price * r.daily_return) AS loss
    FROM held h JOIN (FROM returns JOIN days USING (close_date)) r
        ON h.company = r.company AND r.n BETWEEN h.n - 249 AND h.n
    GROUP BY h.n, r.n
), risks AS (
    SELECT n, list_reverse_sort(list_resize(list(loss), 250, 0))[3] AS value_at_risk
    FROM losses GROUP BY n
)
SELECT h.close_date, sum(h.close_price)::DECIMAL(38, 0) AS portfolio_value,
    coalesce(any_value(r.value_at_risk), 0) AS value_at_risk,
    if(h.is_last, NULL, coalesce(sum(h.close_price - x.close_price), 0))::DECIMAL(38, 0)
        AS next_loss,
    next_loss > coalesce(any_value(r.value_at_risk), 0) AS breached
FROM held h LEFT JOIN held x ON h.company = x.company AND x.n = h.n + 1
LEFT JOIN risks r ON r.n = h.n
GROUP BY h.close_date, h.is_last
"""


def backtest_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily 99% value at risk and next-day loss for a portfolio of one share per company."""
    return value_at_risk.backtest_value_at_risk(Dataset(spark, data_dir).closes)
