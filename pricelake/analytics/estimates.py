"""Estimate full-history statistics with mergeable sketches to avoid shuffling raw ticks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    percentile_approx,
    to_date,
    trunc,
    when,
    xxhash64,
    year,
)

from pricelake.functions.times import seconds_between
from pricelake.schemas import TICK_COLUMNS

PRICE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
DELAY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}

# Every integer up to this magnitude is exactly representable as a double.
_MAX_EXACT_DOUBLE_INT = 2**53


def estimate_price_quantiles(history: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each symbol's yearly price quantiles, with a rank error near ``1 / accuracy``.

    Every estimate is an observed price. Spark's sketch stores doubles, so the rare prices that
    would lose precision are ranked exactly from the corresponding tail of their group. File
    statistics let the scan for these prices skip nearly all files.
    """
    group_keys = ["symbol", "tick_year"]
    price = col("price")
    ticks = history.filter(isnotnull("symbol")).withColumn(
        "tick_year", year("produced_at")
    )
    is_low = price < -_MAX_EXACT_DOUBLE_INT
    is_high = price > _MAX_EXACT_DOUBLE_INT
    in_range_price = when(~is_low & ~is_high, price)
    approx_stats = ticks.groupBy(group_keys).agg(
        count("*").alias("tick_count"),
        percentile_approx(price, list(PRICE_QUANTILES.values()), accuracy).alias(
            "estimates"
        ),
        F.min(in_range_price).alias("least"),
        F.max(in_range_price).alias("greatest"),
    )

    tail_window = Window.partitionBy(*group_keys, is_high).orderBy(
        when(is_high, -price).otherwise(price)
    )
    extremes = ticks.filter(is_low | is_high).groupBy(*group_keys, "price").count()
    extremes = extremes.withColumn("reach", F.sum("count").over(tail_window))

    def estimate_quantile(index: int, probability: float) -> Column:
        rank = ceil(probability * col("tick_count"))
        tail_rank = when(is_high, col("tick_count") + 1 - rank).otherwise(rank)
        contains_rank = tail_rank.between(col("reach") - col("count") + 1, col("reach"))
        estimate = least(greatest(col("estimates")[index], "least"), "greatest")
        return coalesce(F.max(when(contains_rank, price)), F.max(estimate))

    quantiles = (
        estimate_quantile(i, q).alias(name)
        for i, (name, q) in enumerate(PRICE_QUANTILES.items())
    )
    return (
        approx_stats.join(extremes, group_keys, "left")
        .groupBy(*group_keys, "tick_count")
        .agg(*quantiles)
    )


def estimate_load_delay_quantiles(
    history: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate median and tail event-to-load latency per load month."""
    delay = floor(seconds_between(col("produced_at"), col("etl_loading_ts"))).cast(
        "bigint"
    )
    estimates = percentile_approx(delay, list(DELAY_QUANTILES.values()), accuracy)
    return history.groupBy(trunc("etl_loading_ts", "month").alias("load_month")).agg(
        count("*").alias("tick_count"),
        *(estimates[i].alias(name) for i, name in enumerate(DELAY_QUANTILES)),
    )


def estimate_distinct_counts(history: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the number of active symbols and distinct ticks per day, month and year.

    Daily HyperLogLog sketches (about 0.8% error by default) are merged into months and years.
    """
    daily_sketches = (
        history.filter(isnotnull("symbol"))
        .groupBy(to_date("produced_at").alias("day"))
        .agg(
            count("*").alias("tick_count"),
            hll_sketch_agg(xxhash64("symbol"), precision_bits).alias("symbols"),
            hll_sketch_agg(xxhash64(*TICK_COLUMNS), precision_bits).alias("ticks"),
        )
    )
    periods = expr(
        "map('day', day, 'month', trunc(day, 'month'), 'year', trunc(day, 'year'))"
    )
    return (
        daily_sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("tick_count").alias("tick_count"),
            hll_sketch_estimate(hll_union_agg("symbols")).alias("active_symbols"),
            hll_sketch_estimate(hll_union_agg("ticks")).alias("distinct_ticks"),
        )
    )


def find_heavy_hitter_symbols(history: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return symbols that account for at least ``min_percent`` of ticks with a non-null symbol.

    A counter per symbol is cheaper than a sketch here, so the estimates happen to be exact.
    """
    ticks = history.filter(isnotnull("symbol"))
    counts = ticks.groupBy("symbol").agg(count("*").alias("estimated_ticks"))
    with_total = counts.withColumn(
        "total_ticks", counts.agg(F.sum("estimated_ticks")).scalar()
    )
    return with_total.filter(
        col("estimated_ticks") * 100 >= col("total_ticks") * min_percent
    )
