"""Check approximation error bounds and compare optimized statistics with brute-force results."""

import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from pricelake.analytics import correlation, estimates, outliers, trends
from pricelake.queries import ticks
from tests.support import assert_same_rows, make_history_df, run_sql

CLOSES_SCHEMA = "company string, close_date date, close_price bigint"


def assert_near_rank(values, estimate, quantile, tolerance):
    """Assert that ``estimate`` is in sorted ``values``, within rank tolerance of ``quantile``."""
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    max_error = tolerance * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - max_error <= quantile * len(values) <= max_rank + max_error
    )


def reference_sigma_clip(prices):
    inliers, passes = prices, 0
    while True:
        mean = Fraction(sum(inliers), len(inliers))
        variance = sum((price - mean) ** 2 for price in inliers) / len(inliers)
        next_inliers = [
            price for price in inliers if (price - mean) ** 2 <= 9 * variance
        ]
        if next_inliers == inliers:
            return (
                len(inliers),
                len(prices) - len(inliers),
                passes,
                min(inliers),
                max(inliers),
                float(mean),
            )
        inliers, passes = next_inliers, passes + 1


def test_price_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    statement = """SELECT symbol, year(produced_at), list(price ORDER BY price)
        FROM stream_prices_history WHERE symbol IS NOT NULL GROUP BY ALL"""
    groups = {
        (symbol, year): prices
        for symbol, year, prices in run_sql(data_dir, statement)[1]
    }
    for row in ticks.approx_price_quantiles(spark, data_dir).collect():
        prices = groups.pop((row.symbol, row.tick_year))
        assert row.tick_count == len(prices) and row.p05 <= row.p50 <= row.p95
        for name, quantile in estimates.PRICE_QUANTILES.items():
            assert_near_rank(prices, row[name], quantile, 0.01)
    assert not groups


def test_quantiles_distinguish_prices_beyond_double_precision(spark):
    prices = [2**62 + n for n in range(300)]
    history_df = make_history_df(
        spark, *(("A", price, "2024-01-01") for price in prices)
    )
    assert estimates.estimate_price_quantiles(history_df).first()[3:] == (
        prices[14],
        prices[149],
        prices[284],
    )


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    statement = """SELECT date_trunc('month', etl_loading_ts)::DATE,
        list_sort(list(floor((epoch_us(etl_loading_ts) - epoch_us(produced_at)) / 1e6)))
        FROM stream_prices_history GROUP BY ALL"""
    delays_by_month = dict(run_sql(data_dir, statement)[1])
    for row in ticks.approx_load_delay(spark, data_dir).collect():
        delays = delays_by_month.pop(row.load_month)
        assert row.tick_count == len(delays)
        for name, quantile in estimates.DELAY_QUANTILES.items():
            assert_near_rank(delays, row[name], quantile, 0.001)
    assert not delays_by_month


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    statement = """SELECT grain, date_trunc(grain, produced_at)::DATE, count(*),
        count(DISTINCT symbol), count(DISTINCT (symbol, price, produced_at))
        FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM stream_prices_history)
        WHERE symbol IS NOT NULL GROUP BY ALL"""
    counts_by_period = {row[:2]: row[2:] for row in run_sql(data_dir, statement)[1]}
    for row in ticks.approx_distinct_counts(spark, data_dir).collect():
        count, *distinct_counts = counts_by_period.pop(row[:2])
        assert row.tick_count == count
        assert row[3:] == pytest.approx(distinct_counts, rel=0.05, abs=2)
    assert not counts_by_period


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    size = 400_000
    history_df = spark.range(size, numPartitions=16).selectExpr(
        "'A' AS symbol", "id AS price", "TIMESTAMP_NTZ '2024-01-01' AS produced_at"
    )
    for row in estimates.estimate_distinct_counts(history_df).collect():
        assert row.distinct_ticks == pytest.approx(size, rel=0.05)
    quantiles = estimates.estimate_price_quantiles(history_df).first()
    delayed_df = history_df.withColumn(
        "etl_loading_ts", expr("produced_at + price * INTERVAL 1 SECOND")
    )
    assert_near_rank(range(size), quantiles.p95, 0.95, 0.01)
    assert_near_rank(
        range(size),
        estimates.estimate_load_delay_quantiles(delayed_df).first()[-1],
        0.99,
        0.001,
    )


def test_sigma_clipping_matches_exact_arithmetic(spark, data_dir):
    statement = """SELECT symbol, date_trunc('month', produced_at)::DATE, list(price)
        FROM stream_prices_history WHERE symbol IS NOT NULL GROUP BY ALL"""
    expected = [
        (*row[:2], *reference_sigma_clip(row[2]))
        for row in run_sql(data_dir, statement)[1]
    ]
    assert_same_rows(ticks.clip_price_outliers(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    "prices_per_task", [1, 1000], ids=["across tasks", "in one task"]
)
def test_sigma_clipping_is_exact_at_threshold_and_for_extreme_prices(
    spark, prices_per_task
):
    groups = {
        "exactly three sigma": [2**62] * 9 + [2**62 + 10],
        "just beyond": [-(2**62)] * 10 + [-(2**62) - 1],
        "peeled": [*range(20), 10**3, -(10**6), 10**9, 2**63 - 1],
        "widest": [-(2**63), 2**63 - 1],
        "equal": [5] * 12,
    }
    history_df = make_history_df(
        spark, *((s, p, "2024-01-05") for s in groups for p in groups[s])
    )
    expected = [
        (symbol, date(2024, 1, 1), *reference_sigma_clip(prices))
        for symbol, prices in groups.items()
    ]
    assert_same_rows(
        outliers.clip_price_outliers(history_df, 3, prices_per_task).collect(), expected
    )


def test_exponential_averages_do_not_reset_on_long_series(spark):
    rng = random.Random(5)
    prices = [
        2**62 if rng.random() < 0.002 else rng.randint(1, 999) for _ in range(9000)
    ]
    rows = [
        ("A", date(1990, 1, 1) + timedelta(n), price) for n, price in enumerate(prices)
    ]
    actual = trends.exponential_averages(
        spark.createDataFrame(rows, CLOSES_SCHEMA), (2, 12, 26)
    )
    actual = actual.orderBy("close_date").toPandas()
    for span in (2, 12, 26):
        expected = pd.Series(prices).ewm(span=span, adjust=False).mean()
        np.testing.assert_allclose(actual[f"ema_{span}"], expected, rtol=1e-10)


def test_correlations_use_only_overlapping_dates_and_skip_constant_returns(spark):
    rng = np.random.default_rng(6)
    market = rng.normal(0, 0.05, 40)
    series = {
        f"C{n}": 1e4 * np.exp(np.cumsum(market + rng.normal(0, 0.02, 40)))
        for n in range(12)
    }
    prices = pd.DataFrame(series).round().mask(rng.random((40, 12)) < 0.05)
    prices.loc[:9, "C0"] = [1, 10**9] * 5
    prices.loc[:10, "C1"] = np.nan
    prices["doubles"], prices["triples"] = 2.0 ** np.arange(40), pd.Series(
        3.0 ** np.arange(30)
    )
    prices["steep"] = (
        2.0 ** np.arange(40) * 1e6 * np.exp(np.cumsum(market) / 1000)
    ).round()

    returns = {name: np.log(p / p.dropna().shift()) for name, p in prices.items()}
    expected = []
    for a, b in combinations(sorted(returns), 2):
        aligned = pd.concat([returns[a], returns[b]], axis=1).dropna()
        if (
            len(aligned) >= 20
            and aligned.nunique().min() > 1
            and aligned.corr().iloc[0, 1] >= 0.8
        ):
            expected.append((a, b, len(aligned), aligned.corr().iloc[0, 1]))
    rows = [
        (name, date(2024, 1, 1) + timedelta(n), int(p))
        for (n, name), p in prices.stack().items()
    ]
    pairs_df = correlation.find_correlated_pairs(
        spark.createDataFrame(rows, CLOSES_SCHEMA), 20, block_size=4
    )
    assert any(pair[1] == "steep" for pair in expected)
    assert_same_rows(pairs_df.collect(), expected)
