"""Queries that fit statistical models to closing prices and ticks."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricelake.models import (
    anomalies,
    clusters,
    forecast,
    market_factor,
    market_model,
    volatility,
)
from pricelake.operators.cleaning import clean_ticks
from pricelake.queries import shared_sql as sql
from pricelake.queries.dataset import Dataset
from pricelake.queries.sandbox import Sandbox
from pricelake.schemas import TICK_COLUMNS
from pricelake.session import checkpoint_reliably

_log = logging.getLogger(__name__)

MARKET_MODEL_SQL = f"""
WITH {sql.CLOSES}
SELECT company, count(*) AS return_count,
    if(min(market) < max(market), regr_intercept(log_return, market), NULL) AS alpha,
    if(min(market) < max(market), regr_slope(log_return, market), NULL) AS beta,
    if(min(market) < max(market) AND min(log_return) < max(log_return),
        corr(log_return, market) ** 2, NULL) AS r_squared
FROM (SELECT *, avg(log_return) OVER (PARTITION BY close_date) AS market FROM returns)
GROUP BY company HAVING count(*) >= 60
"""


def fit_market_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each company's log returns on the market return to estimate alpha and beta."""
    return market_model.fit_market_model(Dataset(spark, data_dir).closes)


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's loading on the dominant common factor in daily returns."""
    return market_factor.market_factor_loadings(Dataset(spark, data_dir).closes)


def fit_volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a time-varying volatility model for each company and forecast next-day variance."""
    return volatility.fit_volatility_model(Dataset(spark, data_dir).closes)


def cluster_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into four clusters by risk and return."""
    return clusters.cluster_companies(Dataset(spark, data_dir).closes)


def forecast_next_close(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 10, 1)
) -> DataFrame:
    """Train a model on the closes before ``test_from``, save it and forecast the remaining closes.

    Log the test error of the model and of a naive baseline that predicts the previous close.
    """
    closes_df = Dataset(spark, data_dir).closes
    model_table = forecast.model_table(spark, Sandbox(spark).path("model"))
    model_table.replace(forecast.train(closes_df, test_from))
    forecasts_df = checkpoint_reliably(
        forecast.forecast(closes_df, model_table.read(), test_from)
    )
    _log.info("test error: %s", forecast.forecast_errors(forecasts_df).first().asDict())
    return forecasts_df


def score_tick_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each valid raw tick based on its symbol's price history."""
    data = Dataset(spark, data_dir)
    ticks_df = clean_ticks(data.raw("raw_ticks")).select(
        "batch_id", "line_no", *TICK_COLUMNS
    )
    return anomalies.score_ticks(ticks_df, anomalies.fit_price_profiles(data.history))
