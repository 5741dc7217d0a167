"""Validate the models against brute-force fits and held-out data."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from pricelake.models import anomalies, clusters, forecast, market_factor, volatility
from pricelake.queries import models
from pricelake.queries import shared_sql as sql
from pricelake.queries.dataset import Dataset
from tests.support import to_multiset, make_daily_df, make_history_df, run_sql

TEST_FROM = date(2024, 10, 1)


def load_returns_by_company(data_dir, min_returns):
    statement = f"""WITH {sql.CLOSES}
        SELECT company, list(log_return ORDER BY close_date), list(close_date ORDER BY close_date)
        FROM returns GROUP BY company HAVING count(*) >= {min_returns}"""
    return {
        name: pd.Series(values, days)
        for name, values, days in run_sql(data_dir, statement)[1]
    }


def reference_garch(returns, omega, alpha, beta):
    variance = np.mean(returns**2)
    log_likelihood = 0.0
    for value in returns:
        log_likelihood -= (np.log(2 * np.pi * variance) + value**2 / variance) / 2
        variance = omega + alpha * value**2 + beta * variance
    return log_likelihood, variance


@pytest.mark.parametrize(
    "block_numbers", [2_000_000, 4000], ids=["one pass", "iterated"]
)
def test_loadings_match_leading_singular_vector(spark, data_dir, block_numbers):
    series = {
        c: r
        for c, r in load_returns_by_company(data_dir, 60).items()
        if r.nunique() > 1
    }
    closes_df = Dataset(spark, data_dir).closes
    actual = market_factor.market_factor_loadings(
        closes_df, block_numbers=block_numbers
    ).collect()
    assert {row.company: row.return_count for row in actual} == {
        c: len(series[c]) for c in series
    }
    if series:
        matrix = pd.DataFrame(
            {c: (r - r.mean()) / r.std(ddof=0) for c, r in series.items()}
        )
        _, values, vectors = np.linalg.svd(matrix.fillna(0))
        expected = dict(zip(series, vectors[0] * np.sign(vectors[0].sum())))
        assert {row.company: row.loading for row in actual} == pytest.approx(
            expected, abs=1e-9
        )
        assert actual[0].explained_share == pytest.approx(
            values[0] ** 2 / np.sum(values**2)
        )


def test_garch_fit_matches_reference_and_is_no_worse_than_grid_search(spark, data_dir):
    series = {
        c: r.to_numpy()
        for c, r in load_returns_by_company(data_dir, 100).items()
        if r.any()
    }
    alpha, beta = np.array([(a, b) for a in range(20) for b in range(20 - a)]).T / 20
    for fit in models.fit_volatility_model(spark, data_dir).collect():
        returns = series.pop(fit.company)
        assert (
            fit.omega > 0 and min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta < 1
        )
        expected = reference_garch(returns, fit.omega, fit.alpha, fit.beta)
        assert (fit.log_likelihood, fit.next_variance) == pytest.approx(
            expected, rel=1e-9
        )
        grid_log_likelihoods, _ = reference_garch(
            returns, np.mean(returns**2) * (1 - alpha - beta), alpha, beta
        )
        assert fit.log_likelihood >= grid_log_likelihoods.max() - 1e-6
    assert not series


def test_garch_fit_recovers_parameters_of_synthetic_series(spark):
    rng, (omega, alpha, beta) = random.Random(10), (1e-5, 0.12, 0.83)
    variance, level, rows = 2e-4, 1e9, []
    for n in range(8000):
        log_return = rng.gauss(0, math.sqrt(variance))
        variance = omega + alpha * log_return**2 + beta * variance
        level = level * math.exp(log_return)
        rows.append(("A", str(TEST_FROM + timedelta(n)), int(level)))
    fit = volatility.fit_volatility_model(make_daily_df(spark, *rows)).first()
    assert (fit.alpha, fit.beta) == pytest.approx((alpha, beta), abs=0.03)
    returns = np.diff(np.log([price for _, _, price in rows]))
    assert fit.log_likelihood >= reference_garch(returns, omega, alpha, beta)[0]


def test_clustering_converges_and_is_no_worse_than_median_split(spark, data_dir):
    series = load_returns_by_company(data_dir, 60)
    actual = models.cluster_companies(spark, data_dir).toPandas().set_index("company")
    assert sorted(actual.index) == sorted(series)
    if series:
        features = actual[["mean_return", "volatility"]]
        expected = [(series[name].mean(), series[name].std()) for name in actual.index]
        np.testing.assert_allclose(features, expected, atol=1e-12)
        points = (features - features.mean()) / features.std(ddof=0)
        centroids = points.groupby(actual.cluster_no).mean()
        distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assert list(centroids.index) == list(range(min(4, len(series))))
        assert np.mean(distances.argmin(axis=1) == actual.cluster_no) >= 0.99

        def compute_inertia(labels):
            return (
                ((points - points.groupby(labels).transform("mean")) ** 2)
                .to_numpy()
                .sum()
            )

        assert (
            compute_inertia(actual.cluster_no)
            <= compute_inertia((points > points.median()) @ [2, 1]) + 1e-9
        )


def test_identical_companies_share_one_cluster(spark):
    closes_df = make_daily_df(
        spark, *((c, f"2024-01-0{n}", n * n) for c in "ABCDEFG" for n in range(1, 6))
    )
    assert to_multiset(
        clusters.cluster_companies(closes_df, min_returns=3), "cluster_no"
    ) == {(0,): 7}


def test_forecast_error_is_within_tolerance_of_previous_close_baseline(spark, data_dir):
    statement = f"""WITH {sql.CLOSES} SELECT company, close_date, close_price, previous_price
        FROM returns WHERE close_date >= DATE '{TEST_FROM}'"""
    forecasts_df = models.forecast_next_close(spark, data_dir)
    rows = forecasts_df.collect()
    assert sorted(row[:4] for row in rows) == sorted(run_sql(data_dir, statement)[1])
    assert all(0 < row.forecast_price < math.inf for row in rows)
    if rows:
        errors = forecast.forecast_errors(forecasts_df).first()
        assert errors.model_error <= 1.05 * errors.previous_close_error
        assert any(row.forecast_price != row.previous_price for row in rows)


def test_forecast_learns_mean_reversion_without_lookahead_bias(spark):
    rng = random.Random(8)
    days = [TEST_FROM + timedelta(n) for n in range(-400, 100)]
    prices = [
        rng.randint(990, 1010) * (10 if n % 25 == 7 else 1) for n in range(len(days))
    ]
    closes_df = make_daily_df(
        spark, *(("A", str(day), price) for day, price in zip(days, prices))
    )
    forecasts_df = forecast.forecast(
        closes_df, forecast.train(closes_df, TEST_FROM), TEST_FROM
    )
    errors = forecast.forecast_errors(forecasts_df).first()
    assert errors.model_error < 0.6 * errors.previous_close_error

    is_future = col("close_date") >= days[450]
    perturbed_df = closes_df.withColumn(
        "close_price", when(is_future, 7).otherwise(col("close_price"))
    )
    perturbed_forecasts_df = forecast.forecast(
        perturbed_df, forecast.train(perturbed_df, TEST_FROM), TEST_FROM
    )
    up_to_cutoff = col("close_date") <= days[450]
    assert to_multiset(
        perturbed_forecasts_df.where(up_to_cutoff), "forecast_price"
    ) == to_multiset(forecasts_df.where(up_to_cutoff), "forecast_price")


def test_anomaly_scores_detect_held_out_spikes(spark):
    # Synthetic random walks where about one price in twenty is ten times too high or too low.
    rng, ticks, spikes = random.Random(9), [], set()
    for symbol, sigma in {"calm": 0.005, "usual": 0.02, "wild": 0.05}.items():
        level = 5000.0
        for n in range(220):
            level *= math.exp(rng.gauss(0, sigma))
            for hour in range(10, 15):
                factor = rng.choices([1, 10, 0.1], [38, 1, 1])[0]
                timestamp = f"{TEST_FROM + timedelta(n - 200)} {hour}:00:00"
                ticks.append(
                    (symbol, int(level * factor * rng.gauss(1, 0.002)), timestamp)
                )
                spikes |= {ticks[-1]} if factor != 1 else set()
    history_df = make_history_df(
        spark, *(tick for tick in ticks if tick[2] < str(TEST_FROM))
    )
    incoming = [tick for tick in ticks if tick[2] >= str(TEST_FROM)] + ticks[100:200]
    timestamp = "2024-10-05 00:00:00"
    unseen_symbol_cases = {
        ("new", 5, timestamp): "unknown",
        ("new", 0, timestamp): "implausible",
    }

    profiles = anomalies.fit_price_profiles(history_df)
    scored = anomalies.score_ticks(
        make_history_df(spark, *incoming, *unseen_symbol_cases), profiles
    ).collect()
    verdicts = {
        (row.symbol, row.price, str(row.produced_at)): row.verdict for row in scored
    }
    assert (
        verdicts
        == {t: "implausible" if t in spikes else "plausible" for t in incoming}
        | unseen_symbol_cases
    )


def test_every_valid_raw_tick_is_scored(spark, data_dir):
    expected = run_sql(
        data_dir, f"WITH {sql.RAW_TICKS} SELECT batch_id, line_no FROM ticks"
    )[1]
    scored = models.score_tick_anomalies(spark, data_dir).collect()
    assert sorted(row[:2] for row in scored) == sorted(expected)
    assert all(row.score is None or 0 <= row.score < math.inf for row in scored)
