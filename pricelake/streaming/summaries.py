"""Incrementally maintained summary tables: bars, moving averages, sessions and feed health.

Summary rows are mergeable partial aggregates, so each micro-batch is aggregated independently and
merged with the existing rows. Tables are partitioned by calendar period, and only the affected
partitions are read and rewritten.
"""

from abc import ABC, abstractmethod
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sequence,
    to_date,
    trunc,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from pricelake.functions.times import min_date_literal, is_in_dates, period_start
from pricelake.functions.values import widen_to_decimal
from pricelake.operators.bars import merge_bars, single_tick_bars
from pricelake.operators.cleaning import BAD_PRICE, BAD_TIME, filter_valid
from pricelake.session import cached
from pricelake.sources.table import LoadId, Table
from pricelake.streaming.schedule import Schedule

# Partition granularity. Days suit a live feed; months suit a replay whose batches span weeks.
Period = Literal["day", "week", "month"]


def truncate_to_period(time_col: Column | str, period: Period) -> Column:
    """Truncate ``time_col`` to the first day of its period."""
    return to_date(time_col) if period == "day" else trunc(time_col, period)


def collect_distinct_periods(df: DataFrame) -> list[str]:
    """Collect the distinct values of the low-cardinality ``period`` column.

    Values are returned as strings because a window around a tick in year 1 or 9999 can fall outside
    Python's date range.
    """
    return [
        period for (period,) in df.selectExpr("string(period)").distinct().collect()
    ]


class SummaryTable(ABC):
    """A table of mergeable aggregates, partitioned by the period of its ``time`` column."""

    schema: str
    time: str

    def __init__(self, spark: SparkSession, path: str, period: Period = "day"):
        self.table = Table(spark, path, f"{self.schema}, period date", "period")
        self.period = self.table.version().notes.get("period", period)

    @abstractmethod
    def parts(self, typed_ticks: DataFrame) -> DataFrame:
        """Map each typed tick to single-tick partial aggregates."""

    @abstractmethod
    def merge(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates that belong to the same group."""

    def touched(self, updates: DataFrame) -> list[str]:
        """Return the periods whose existing rows may need to be merged with ``updates``."""
        return collect_distinct_periods(updates)

    def start(self, stream: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Update the table incrementally from a stream of typed ticks."""
        return schedule.for_each_batch(self.parts(stream), self.add)

    def add(self, partials: DataFrame, load_id: LoadId) -> None:
        """Merge a batch of partial aggregates into the table, unless it is already committed."""
        version = self.table.version()
        if version.has(load_id):
            return
        with cached(self._merged(partials)) as updates:
            folders = version.folders_of(self.touched(updates))
            merged = (
                self._merged(updates.unionByName(self.table.read(folders)))
                if folders
                else updates
            )
            self.table.replace(
                self.table.balanced(merged), folders, load_id, {"period": self.period}
            )

    def _merged(self, partials: DataFrame) -> DataFrame:
        return self.merge(partials).withColumn(
            "period", truncate_to_period(self.time, self.period)
        )


class LiveBars(SummaryTable):
    """Five-minute OHLC bars of valid ticks. A late tick updates its bar."""

    schema = (
        "symbol string, bar_start timestamp_ntz, open_price bigint, high_price bigint, "
        "low_price bigint, close_price bigint, tick_count bigint, open_at timestamp_ntz, "
        "close_at timestamp_ntz"
    )
    time = "bar_start"
    minutes = 5

    def parts(self, typed_ticks: DataFrame) -> DataFrame:
        return single_tick_bars(filter_valid(typed_ticks), self.minutes)

    def merge(self, partials: DataFrame) -> DataFrame:
        return merge_bars(partials)


class SlidingAverages(SummaryTable):
    """Mean price of valid ticks per symbol over a 15-minute window that slides every 5 minutes."""

    schema = (
        "symbol string, period_start timestamp_ntz, tick_count bigint, price_sum decimal(38,0), "
        "mean_price double"
    )
    time = "period_start"
    length = "15 minutes"
    step = "5 minutes"

    def parts(self, typed_ticks: DataFrame) -> DataFrame:
        return (
            filter_valid(typed_ticks)
            .filter(isnotnull("symbol"))
            .select(
                "symbol",
                window("produced_at", self.length, self.step)["start"].alias(
                    "period_start"
                ),
                lit(1).alias("tick_count"),
                widen_to_decimal("price").alias("price_sum"),
            )
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        tick_count = F.sum("tick_count")
        price_sum = F.sum("price_sum")
        return partials.groupBy("symbol", "period_start").agg(
            tick_count.alias("tick_count"),
            price_sum.alias("price_sum"),
            (price_sum.cast("double") / tick_count).alias("mean_price"),
        )


class FeedSessions(SummaryTable):
    """Gap-based session windows of valid ticks per symbol. A late tick can merge two sessions."""

    schema = (
        "symbol string, first_at timestamp_ntz, last_at timestamp_ntz, tick_count bigint, "
        "low_price bigint, high_price bigint"
    )
    time = "last_at"
    longest_pause = timedelta(minutes=5)

    def parts(self, typed_ticks: DataFrame) -> DataFrame:
        return (
            filter_valid(typed_ticks)
            .filter(isnotnull("symbol"))
            .selectExpr(
                "symbol",
                "produced_at AS first_at",
                "produced_at AS last_at",
                "1 AS tick_count",
                "price AS low_price",
                "price AS high_price",
            )
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        # Sessions that start in the same gap-sized time bucket always merge. Pre-aggregating them
        # limits the window to one row per bucket, however many ticks a symbol has.
        time_bucket = period_start(
            col("first_at"), self.longest_pause // timedelta(minutes=1)
        )
        symbol_window = Window.partitionBy("symbol").orderBy("first_at")
        previous_end = F.max("last_at").over(
            symbol_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        bucket_sessions = self._unite(partials, time_bucket).withColumn(
            "after_pause", col("first_at") > previous_end + lit(self.longest_pause)
        )
        return self._unite(bucket_sessions, count_if("after_pause").over(symbol_window))

    def touched(self, updates: DataFrame) -> list[str]:
        # A session can span periods other than the partition it is stored in.
        candidate_periods = collect_distinct_periods(
            updates.withColumn("period", self._reach(self.longest_pause))
        )
        if not candidate_periods:
            return []
        existing_sessions = self.table.read().filter(
            col("period") >= min_date_literal(candidate_periods)
        )
        session_periods = existing_sessions.withColumn(
            "reach", self._reach(timedelta(0))
        )
        return collect_distinct_periods(
            session_periods.filter(is_in_dates("reach", candidate_periods))
        )

    def _reach(self, margin: timedelta) -> Column:
        """Explode a session into every period it overlaps when padded by ``margin``."""
        first_period = truncate_to_period(col("first_at") - lit(margin), self.period)
        last_period = truncate_to_period(col("last_at") + lit(margin), self.period)
        return explode(
            sequence(first_period, last_period, expr(f"INTERVAL 1 {self.period}"))
        )

    @staticmethod
    def _unite(partials: DataFrame, session_key: Column) -> DataFrame:
        grouped = partials.withColumn("session", session_key).groupBy(
            "symbol", "session"
        )
        return grouped.agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("tick_count").alias("tick_count"),
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
        ).drop("session")


class FeedHealth(SummaryTable):
    """Volume, data quality and lateness metrics for decoded records, by arrival hour."""

    schema = (
        "hour_start timestamp_ntz, record_count bigint, payload_bytes bigint, malformed bigint, "
        "bad_price bigint, bad_time bigint, accepted bigint, late bigint"
    )
    time = "hour_start"
    late_after = timedelta(minutes=5)

    def parts(self, typed_ticks: DataFrame) -> DataFrame:
        is_well_formed = col("well_formed")
        is_accepted = isnull("fault")
        delay = col("arrived_at") - col("produced_at")
        metrics = {
            "record_count": lit(1),
            "payload_bytes": octet_length("value"),
            "malformed": ~is_well_formed,
            BAD_PRICE: is_well_formed & col("fault").eqNullSafe(BAD_PRICE),
            BAD_TIME: col("fault").eqNullSafe(BAD_TIME),
            "accepted": is_accepted,
            "late": is_accepted & (delay > lit(self.late_after)),
        }
        return typed_ticks.select(
            period_start(col("arrived_at"), 60).alias("hour_start"),
            *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        metric_cols = [
            name for name in partials.columns if name not in ("hour_start", "period")
        ]
        return partials.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        )
