"""Score incoming ticks to detect prices that are well-formed but anomalous.

Each symbol's log price is modelled as a random walk, with its daily price level and volatility
estimated from history. Both estimates use medians, because the history itself contains outliers.
A tick's score is its deviation from the level in units of volatility, scaled for elapsed time.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    ln,
    median,
    percentile_approx,
    size,
    sort_array,
    sqrt,
    to_date,
    when,
    zeroifnull,
)

from pricelake.operators.as_of import join_as_of_day

# Rolling median window for the price level, in active days. The level lags by about half of it.
_LEVEL_DAYS = 5
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
# Each symbol's volatility is shrunk toward this prior, weighted as _PRIOR_DAYS observations.
_PRIOR_STEP = 0.02
_PRIOR_DAYS = 5


def fit_price_profiles(history: DataFrame) -> DataFrame:
    """Estimate ``expected_price`` and ``daily_step`` (volatility) per symbol and active ``day``."""
    daily_medians = (
        history.filter(isnotnull("symbol") & (col("price") > 0))
        .groupBy("symbol", to_date("produced_at").alias("day"))
        .agg(percentile_approx(col("price").cast("double"), 0.5, 1000).alias("median"))
    )
    symbol_window = Window.partitionBy("symbol")
    day_window = symbol_window.orderBy("day")
    rolling_window = day_window.rowsBetween(1 - _LEVEL_DAYS, 0)
    abs_log_return = F.abs(ln(col("median") / lag("median").over(day_window)))
    daily_stats = daily_medians.withColumns(
        {
            "recent": sort_array(collect_list("median").over(rolling_window)),
            "step": abs_log_return / sqrt(datediff("day", lag("day").over(day_window))),
        }
    )
    num_obs = count("step").over(symbol_window)
    sigma = _MAD_TO_SIGMA * zeroifnull(median("step").over(symbol_window))
    return daily_stats.select(
        "symbol",
        "day",
        col("day").alias("profile_day"),
        get("recent", ((size("recent") - 1) / 2).cast("int")).alias("expected_price"),
        ((num_obs * sigma + _PRIOR_DAYS * _PRIOR_STEP) / (num_obs + _PRIOR_DAYS)).alias(
            "daily_step"
        ),
    )


def score_ticks(
    ticks: DataFrame, profiles: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Add ``expected_price``, ``score`` and ``verdict`` to clean ticks.

    Late ticks are scored against the profile as of their event date. The verdict is ``implausible``
    for a score above ``threshold`` or a non-positive price, ``unknown`` if no profile exists on or
    before that date, and ``plausible`` otherwise.
    """
    price = col("price")
    expected = col("expected_price")
    elapsed_days = datediff("produced_at", "profile_day") + _LEVEL_DAYS / 2
    # Allow for rounding: prices are integers, so even a low-priced symbol moves in whole units.
    sigma = col("daily_step") * sqrt(elapsed_days) + 0.5 / expected
    log_deviation = F.abs(ln(greatest(price, lit(0.01)) / expected))
    verdict = (
        when((price <= 0) | (col("score") > threshold), "implausible")
        .when(isnull("score"), "unknown")
        .otherwise("plausible")
    )
    scored = join_as_of_day(ticks, profiles).withColumn("score", log_deviation / sigma)
    return scored.select(*ticks.columns, expected, "score", verdict.alias("verdict"))
