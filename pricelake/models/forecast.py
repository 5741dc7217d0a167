"""Forecast each company's next close.

The previous close is usually the best forecast, but spikes revert while stock splits persist. The
model therefore buckets closes into regimes by their log distance from the company's rolling median,
and learns a mean reversion rate (``pull``) for each regime. All companies share one model, so it
has only a few rows and is trained in a single aggregation.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    avg,
    col,
    exp,
    expr,
    get,
    lag,
    lit,
    ln,
    signum,
    size,
    sort_array,
    struct,
    when,
)

from pricelake.operators.closes import company_date_window, log_returns
from pricelake.schemas import DAILY_KEY
from pricelake.sources.table import Table

_RECENT_CLOSES = 5
# Added to both prices so that a low-priced stock moving from 1 to 2 isn't treated as a spike.
_DAMPING = 10.0
_REGIME_EDGES = (0.02, 0.1, 0.5, 1.5)
_REVERSION_GRID = [tenths / 10 for tenths in range(11)]
# Regimes with fewer training examples than this get a reversion rate of zero.
_MIN_EXAMPLES = 3
# Absolute returns beyond this are treated as jumps and don't contribute to the drift.
_ORDINARY_RETURN = 0.1


def model_table(spark: SparkSession, path: str) -> Table:
    """Return the saved model at ``path``."""
    return Table(spark, path, "regime int, examples bigint, pull double, drift double")


def train(closes: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on closes before ``cutoff_date``, minimising the mean absolute error in log price."""
    examples = _with_features(closes.filter(col("close_date") < cutoff_date))
    log_return = col("log_return")
    count = F.count("*")
    errors = (
        struct(
            F.round(avg(F.abs(log_return - rate * col("gap"))), 12),
            lit(rate).alias("pull"),
        )
        for rate in _REVERSION_GRID
    )
    best_rate = array_min(array(*errors))["pull"]
    non_jump_return = when(F.abs(log_return) < _ORDINARY_RETURN, log_return)
    regimes = examples.groupBy("regime").agg(
        count.alias("examples"),
        when(count >= _MIN_EXAMPLES, best_rate).otherwise(0.0).alias("pull"),
        F.sum(non_jump_return).alias("ordinary_sum"),
    )
    drift = expr(
        "round(zeroifnull(sum(ordinary_sum) OVER ()) / sum(examples) OVER (), 12)"
    )
    return regimes.select("regime", "examples", "pull", drift.alias("drift"))


def forecast(closes: DataFrame, model: DataFrame, start_date: date) -> DataFrame:
    """Forecast every close on or after ``start_date``, using only the model and earlier closes."""
    regimes = model.collect()
    log_return = lit(regimes[0].drift if regimes else 0.0)
    for row in regimes:
        log_return += when(
            col("regime") == row.regime, row.pull * col("gap")
        ).otherwise(0)
    price = (col("previous_price") * exp(log_return)).alias("forecast_price")
    features = _with_features(closes).filter(col("close_date") >= start_date)
    return features.select(*DAILY_KEY, "close_price", "previous_price", price)


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the mean absolute log error of the model and of the previous-close baseline."""
    return forecasts.selectExpr(
        "count(*) AS forecasts",
        "avg(abs(ln(forecast_price / close_price))) AS model_error",
        "avg(abs(ln(previous_price / close_price))) AS previous_close_error",
    )


def _with_features(closes: DataFrame) -> DataFrame:
    lags = (
        lag("close_price", n + 1).over(company_date_window())
        for n in range(_RECENT_CLOSES)
    )
    median = get("recent", ((size("recent") - 1) / 2).cast("int"))
    return (
        log_returns(
            closes.withColumn("recent", sort_array(array_compact(array(*lags))))
        )
        .withColumn("gap", ln((median + _DAMPING) / (col("previous_price") + _DAMPING)))
        .withColumn("regime", _regime(col("gap")))
    )


def _regime(gap: Column) -> Column:
    bucket = sum((F.abs(gap) > edge).cast("int") for edge in _REGIME_EDGES)
    return signum(gap).cast("int") * bucket
