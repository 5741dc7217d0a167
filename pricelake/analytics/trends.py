"""Technical indicators per company, computed from `pricelake.operators.closes.get_valid_closes`."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    lag,
    last,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    stddev_samp,
    unix_date,
    when,
    zeroifnull,
)

from pricelake.functions.values import widen_to_decimal
from pricelake.operators.closes import (
    company_date_window,
    log_returns,
    with_previous_price,
)
from pricelake.schemas import DAILY_KEY

TRADING_DAYS_PER_YEAR = 252

# Weights within one EMA block stay below e to this power. Contributions from a full block earlier
# have decayed by the same factor, so they are negligible at double precision.
_MAX_BLOCK_LOG_DECAY = 300


def moving_average_crossovers(
    closes: DataFrame, short_period: int = 20, long_period: int = 50
) -> DataFrame:
    """Return the short and long simple moving averages of the closes, and flag crossovers."""

    def rolling_sum(period: int) -> Column:
        lagged_total = lag("total", period, 0).over(company_date_window())
        return when(col("close_no") >= period, col("total") - lagged_total)

    is_above = col("above")
    was_above = lag("above").over(company_date_window())
    crossover = when(is_above & ~was_above, "up").when(~is_above & was_above, "down")
    return (
        closes.withColumn("close_no", row_number().over(company_date_window()))
        .withColumn(
            "total", F.sum(widen_to_decimal("close_price")).over(company_date_window())
        )
        .withColumns(
            {
                "short_sum": rolling_sum(short_period),
                "long_sum": rolling_sum(long_period),
            }
        )
        .withColumn(
            "above", col("short_sum") * long_period > col("long_sum") * short_period
        )
        .select(
            *DAILY_KEY,
            (col("short_sum").cast("double") / short_period).alias(
                f"average_{short_period}"
            ),
            (col("long_sum").cast("double") / long_period).alias(
                f"average_{long_period}"
            ),
            crossover.alias("crossing"),
        )
    )


def exponential_averages(
    closes: DataFrame, spans: Sequence[int] = (12, 26)
) -> DataFrame:
    """Add an ``ema_<span>`` for each span (2 or more), seeded with the company's first close."""
    averages = closes.withColumn(
        "close_no", row_number().over(company_date_window()) - 1
    )
    for span in spans:
        averages = _with_exponential_average(averages, span)
    return averages.drop("close_no")


def _with_exponential_average(closes: DataFrame, span: int) -> DataFrame:
    """Add an EMA column by unrolling the recurrence into an exponentially weighted running sum.

    The weights would overflow on a long series, so they reset in each block of closes, and each
    block adds the decayed final average of the previous block.
    """
    alpha = 2 / (span + 1)
    block_size = int(_MAX_BLOCK_LOG_DECAY / -math.log1p(-alpha))
    close_no = col("close_no")
    block_offset = close_no % block_size
    decay = F.pow(1 - alpha, block_offset + 1)
    weighted_price = when(close_no == 0, 1.0).otherwise(alpha) * col("close_price")
    block_window = Window.partitionBy("company", close_no - block_offset).orderBy(
        "close_date"
    )
    block_end_ema = last(
        when(block_offset == block_size - 1, col("own")), ignorenulls=True
    )
    previous_block_ema = zeroifnull(
        block_end_ema.over(
            company_date_window().rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    return (
        closes.withColumn(
            "own", F.sum(weighted_price / decay).over(block_window) * decay
        )
        .withColumn(f"ema_{span}", col("own") + previous_block_ema * decay)
        .drop("own")
    )


def rolling_volatility(closes: DataFrame, window_size: int = 20) -> DataFrame:
    """Return annualised volatility over the last ``window_size`` log returns, full windows only."""
    rolling_stddev = stddev_samp("log_return").over(
        company_date_window().rowsBetween(1 - window_size, 0)
    )
    volatility = log_returns(closes).select(
        *DAILY_KEY,
        lag("previous_date", window_size - 1)
        .over(company_date_window())
        .alias("since_date"),
        (rolling_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)).alias("volatility"),
    )
    return volatility.filter(isnotnull("since_date"))


def trailing_high_low(closes: DataFrame, weeks: int = 52) -> DataFrame:
    """Add the high and low over the trailing ``weeks`` to each close, and flag new highs and lows.

    A sliding frame would rescan the whole window for each close. Instead, dates are bucketed into
    blocks of the window's length. Each window is then a prefix of one block plus a suffix of the
    previous block, and both can be computed with a running max or min.
    """
    window_days = 7 * weeks
    epoch_day = unix_date("close_date")
    price = col("close_price")
    in_current_block = col("ahead") == 0
    bucketed = closes.withColumn("ahead", explode(lit([0, 1]))).withColumns(
        {
            "block": floor(epoch_day / window_days) + col("ahead"),
            "place": pmod(epoch_day, lit(window_days)),
        }
    )
    block_window = Window.partitionBy("company", "block").rangeBetween(
        Window.unboundedPreceding, -1
    )
    prefix_window = block_window.orderBy("place")
    suffix_window = block_window.orderBy(desc("place"))
    prefix_price = when(in_current_block, price)
    suffix_price = when(~in_current_block, price)
    high = greatest(
        F.max(prefix_price).over(prefix_window), F.max(suffix_price).over(suffix_window)
    )
    low = least(
        F.min(prefix_price).over(prefix_window), F.min(suffix_price).over(suffix_window)
    )
    return (
        bucketed.withColumns({"earlier_high": high, "earlier_low": low})
        .filter(in_current_block)
        .select(
            *closes.columns,
            greatest(price, "earlier_high").alias(f"high_{weeks}w"),
            least(price, "earlier_low").alias(f"low_{weeks}w"),
            (price > coalesce("earlier_high", price)).alias("new_high"),
            (price < coalesce("earlier_low", price)).alias("new_low"),
        )
    )


def price_streaks(closes: DataFrame, min_moves: int = 3) -> DataFrame:
    """Return maximal streaks of at least ``min_moves`` consecutive price moves in one direction."""
    price = col("close_price")
    previous_price = col("previous_price")
    direction_changed = ~col("direction").eqNullSafe(
        lag("direction").over(company_date_window())
    )
    return (
        with_previous_price(closes)
        .withColumn(
            "direction",
            when(price > previous_price, "up").when(price < previous_price, "down"),
        )
        .withColumn("turn_date", when(direction_changed, col("close_date")))
        .withColumn("start_date", F.max("turn_date").over(company_date_window()))
        .filter(isnotnull("direction"))
        .groupBy("company", "start_date")
        .agg(
            F.max("close_date").alias("end_date"),
            when(bool_and(price > previous_price), "up")
            .otherwise("down")
            .alias("direction"),
            count("*").alias("moves"),
            min_by(previous_price, "close_date").alias("from_price"),
            max_by(price, "close_date").alias("to_price"),
        )
        .filter(col("moves") >= min_moves)
    )
