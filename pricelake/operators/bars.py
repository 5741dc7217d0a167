"""Mergeable open, high, low and close (OHLC) bars.

Each bar stores the timestamps of its opening and closing ticks, so bars can be rolled up into
longer intervals and updated incrementally with late ticks, without rereading the other ticks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from pricelake.functions.times import period_start

BAR_VALUE_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "tick_count",
)


def single_tick_bars(ticks: DataFrame, minutes: int) -> DataFrame:
    """Convert each tick with a non-null symbol to a single-tick bar, as input to `merge_bars`."""
    return ticks.filter(isnotnull("symbol")).select(
        "symbol",
        period_start(col("produced_at"), minutes).alias("bar_start"),
        *(
            col("price").alias(f"{name}_price")
            for name in ("open", "high", "low", "close")
        ),
        lit(1).cast("bigint").alias("tick_count"),
        col("produced_at").alias("open_at"),
        col("produced_at").alias("close_at"),
    )


def merge_bars(bars: DataFrame) -> DataFrame:
    """Aggregate bars into one per ``symbol`` and ``bar_start``."""
    merged = bars.groupBy("symbol", "bar_start").agg(
        F.min(struct("open_at", "open_price")).alias("opening"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max(struct("close_at", "close_price")).alias("closing"),
        F.sum("tick_count").alias("tick_count"),
    )
    flattened = merged.select("*", "opening.*", "closing.*")
    return flattened.select(
        "symbol", "bar_start", *BAR_VALUE_COLUMNS, "open_at", "close_at"
    )
