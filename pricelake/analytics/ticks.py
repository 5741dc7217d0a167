"""Prices derived from the tick history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    explode,
    expr,
    hour,
    isnotnull,
    isnull,
    last_day,
    lead,
    lit,
    make_dt_interval,
    map_from_arrays,
    max_by,
    min_by,
    sequence,
    to_date,
    trunc,
    try_divide,
    try_subtract,
    zeroifnull,
)

from pricelake.functions.times import seconds_between
from pricelake.operators.as_of import with_previous_close
from pricelake.operators.bars import merge_bars, single_tick_bars
from pricelake.operators.latest import (
    is_in_correct_partition,
    get_latest_ticks,
    recency_key,
)
from pricelake.operators.running import (
    agg_preceding,
    agg_following,
    with_running_aggregates,
)
from pricelake.schemas import TICK_COLUMNS

TICKS_PER_TASK = 500_000


def tick_bars(history: DataFrame) -> DataFrame:
    """Return minute, hour and day OHLC bars, rolled up from a single aggregation by minute.

    There may be nearly as many bars as ticks, so partitions are sized from the tick count, at about
    `TICKS_PER_TASK` each. Ticks are partitioned by symbol and minute, then bars by symbol and day.
    """
    default_parallelism = history.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(default_parallelism, history.count() // TICKS_PER_TASK)
    minute = col("minute")
    midnight = to_date(minute).cast("timestamp_ntz")
    bar_starts = [minute, midnight + make_dt_interval(hours=hour(minute)), midnight]
    start_by_size = map_from_arrays(lit(["minute", "hour", "day"]), array(*bar_starts))
    return (
        merge_bars(
            single_tick_bars(history, 1).repartition(
                num_partitions, "symbol", "bar_start"
            )
        )
        .withColumnRenamed("bar_start", "minute")
        .withColumn("day", to_date(minute))
        .repartition(num_partitions, "symbol", "day")
        .select("*", explode(start_by_size).alias("bar_size", "bar_start"))
        .groupBy("symbol", "day", "bar_size", "bar_start")
        .agg(
            min_by("open_price", minute).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", minute).alias("close_price"),
            F.sum("tick_count").alias("tick_count"),
        )
        .drop("day")
    )


def time_weighted_price(history: DataFrame) -> DataFrame:
    """Return each symbol's daily time-weighted average price (TWAP).

    Ticks with the same timestamp are deduplicated to their highest price. The resulting points are
    aggregated by hour and then by day, so no window partition sorts more than one hour of ticks for
    one symbol.
    """
    points = (
        history.filter(isnotnull("symbol"))
        .groupBy("symbol", col("produced_at").alias("first_at"))
        .agg(F.max("price").alias("last_price"))
        .selectExpr("*", "first_at AS last_at", "1 AS point_count", "0 AS area")
        .withColumn("price_day", to_date("first_at"))
    )
    hourly_intervals = _merge_intervals(
        points.withColumn("hour", hour("first_at")), "symbol", "price_day", "hour"
    )
    span_seconds = seconds_between(col("first_at"), col("last_at"))
    twap = try_divide(col("area").cast("double"), span_seconds)
    return _merge_intervals(hourly_intervals, "symbol", "price_day").select(
        "symbol",
        "price_day",
        "point_count",
        span_seconds.cast("bigint").alias("span_seconds"),
        coalesce(twap, "last_price").alias("weighted_price"),
    )


def _merge_intervals(intervals: DataFrame, *group_keys: str) -> DataFrame:
    """Merge each group's time intervals, forward-filling the last price across the gaps.

    ``area`` is the exact sum of price times seconds.
    """
    next_start = lead("first_at").over(
        Window.partitionBy(*group_keys).orderBy("first_at")
    )
    gap_seconds = seconds_between(col("last_at"), next_start).cast("decimal(11,6)")
    grouped = intervals.withColumn(
        "area_after", col("last_price") * gap_seconds
    ).groupBy(*group_keys)
    area = F.sum(col("area") + zeroifnull("area_after")).cast("decimal(31,6)")
    return grouped.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        max_by("last_price", "last_at").alias("last_price"),
        F.sum("point_count").alias("point_count"),
        area.alias("area"),
    )


def ticks_with_previous_close(history: DataFrame, closes: DataFrame) -> DataFrame:
    """As-of join each tick to the latest close before its date, and add ``relative_change``."""
    price = col("price")
    previous_close = col("previous_close")
    change = coalesce(
        try_subtract(price, previous_close), price.cast("double") - previous_close
    )
    joined = with_previous_close(history.select(*TICK_COLUMNS), closes)
    return joined.withColumn("relative_change", change / previous_close)


def month_end_snapshots(history: DataFrame) -> DataFrame:
    """Return each symbol's latest tick as of every month end, starting from its first month."""
    ticks = history.filter(is_in_correct_partition())
    month = trunc("produced_at", "month")
    latest_per_month = get_latest_ticks(ticks, month.alias("month"))
    final_month = ticks.agg(F.max(month)).scalar()
    next_month = lead("month").over(Window.partitionBy("symbol").orderBy("month"))
    snapshot_month = explode(sequence("month", "last_month", expr("INTERVAL 1 MONTH")))
    return (
        latest_per_month.withColumn(
            "last_month", coalesce(add_months(next_month, -1), final_month)
        )
        .withColumn("month", snapshot_month)
        .select("symbol", last_day("month").alias("month_end"), "price", "produced_at")
    )


def snapshot_change_log(history: DataFrame) -> DataFrame:
    """Return the snapshot's SCD Type 2 price history, with validity ranges based on load time."""
    window_args = {
        "keys": ["symbol"],
        "order": ["valid_from"],
        "slices": to_date("valid_from"),
    }
    latest_per_load = get_latest_ticks(
        history.filter(is_in_correct_partition()),
        col("etl_loading_ts").alias("valid_from"),
    )
    with_previous = with_running_aggregates(
        latest_per_load, **window_args, previous=agg_preceding(F.max, recency_key())
    )
    changes = with_previous.filter(
        isnull("previous") | (recency_key() > col("previous"))
    )
    versions = with_running_aggregates(
        changes, **window_args, valid_to=agg_following(F.min, col("valid_from"))
    )
    previous_price = col("previous.price").alias("previous_price")
    return versions.select(
        "symbol", "valid_from", "valid_to", "price", "produced_at", previous_price
    )
