"""Streaming alerts for ticks whose price change exceeds a threshold."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, to_date, when
from pyspark.sql.streaming import StreamingQuery

from pricelake.functions.times import utc_now
from pricelake.functions.values import exceeds_percent_change
from pricelake.operators.as_of import with_previous_close
from pricelake.operators.cleaning import filter_valid
from pricelake.operators.latest import recency_key
from pricelake.operators.running import (
    agg_preceding,
    with_balanced_slices,
    with_running_aggregates,
)
from pricelake.plans.snapshot import upsert_snapshot
from pricelake.schemas import TICK_COLUMNS
from pricelake.session import cached
from pricelake.sources.records import decode_records
from pricelake.sources.table import LoadId, Table
from pricelake.streaming.close_lookup import CloseLookup
from pricelake.streaming.schedule import Schedule

_ALERT_BASE_SCHEMA = (
    "record_id bigint, symbol string, price bigint, produced_at timestamp_ntz"
)


def get_band_alert_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of `stream_band_alerts` at ``path``."""
    return Table(
        spark, path, f"{_ALERT_BASE_SCHEMA}, previous_close bigint, direction string"
    )


def get_jump_alert_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of `stream_price_jumps` at ``path``."""
    return Table(
        spark,
        path,
        f"{_ALERT_BASE_SCHEMA}, previous_price bigint, previous_at timestamp_ntz",
    )


def stream_band_alerts(
    records: DataFrame,
    read_daily: Callable[[], DataFrame],
    alerts: Table,
    schedule: Schedule,
    threshold_pct: int = 10,
) -> StreamingQuery:
    """Write an alert for each tick more than ``threshold_pct`` percent from its previous close.

    ``read_daily`` is called for every micro-batch to pick up newly loaded closes. The daily table
    is scanned only when its input files have changed.
    """
    lookup = CloseLookup(read_daily)

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(batch_df) as ticks:
            days = [
                day
                for (day,) in ticks.select(to_date("produced_at")).distinct().collect()
            ]
            alerts.append(
                detect_band_breaches(ticks, lookup.in_force_on(days), threshold_pct),
                load_id,
            )

    return schedule.for_each_batch(
        filter_valid(decode_records(records)).select("record_id", *TICK_COLUMNS),
        process_batch,
    )


def detect_band_breaches(
    ticks: DataFrame, closes: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return ticks outside the band around ``previous_close``, with the breach ``direction``."""
    price = col("price")
    previous_close = col("previous_close")
    return (
        with_previous_close(ticks, closes)
        .filter(exceeds_percent_change(threshold_pct, price, previous_close))
        .withColumn(
            "direction", when(price > previous_close, "above").otherwise("below")
        )
        .drop("previous_date")
    )


def stream_price_jumps(
    records: DataFrame,
    snapshot: Table,
    alerts: Table,
    schedule: Schedule,
    threshold_pct: int = 10,
) -> StreamingQuery:
    """Write an alert when a new tick moves its symbol's price by over ``threshold_pct`` percent.

    ``snapshot`` must be dedicated to this job. It is upserted after the alerts are written, so a
    replayed micro-batch is compared against the same prices as the first attempt.
    """

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if not snapshot.version().has(load_id):
            with cached(batch_df) as ticks:
                alerts.append(
                    detect_price_jumps(ticks, snapshot.read(), threshold_pct), load_id
                )
                upsert_snapshot(ticks, snapshot, utc_now(), load_id)

    valid_ticks = filter_valid(decode_records(records)).filter(isnotnull("symbol"))
    return schedule.for_each_batch(
        valid_ticks.select("record_id", "arrived_at", *TICK_COLUMNS), process_batch
    )


def detect_price_jumps(
    ticks: DataFrame, snapshot_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return ticks whose price jumps from the latest tick in the snapshot or earlier arrivals.

    A duplicate is never newer than its first occurrence, so ticks are deduplicated first. They are
    sorted in equal-sized slices, which avoids skew even when a burst shares one arrival time.
    """
    first_arrival = F.min(struct("arrived_at", "record_id")).alias("arrival")
    deduplicated = (
        ticks.groupBy(*TICK_COLUMNS)
        .agg(first_arrival)
        .select(*TICK_COLUMNS, "arrival.*")
    )
    combined = deduplicated.unionByName(
        snapshot_df.select(*TICK_COLUMNS), allowMissingColumns=True
    )
    partition_cols = ["symbol"]
    order_cols = ["arrived_at", "record_id"]
    sliced = with_balanced_slices(combined, partition_cols, order_cols)
    previous_tick = agg_preceding(F.max, recency_key())
    with_previous = with_running_aggregates(
        sliced, partition_cols, order_cols, col("slice_no"), previous=previous_tick
    ).select(
        "record_id",
        *TICK_COLUMNS,
        col("previous.price").alias("previous_price"),
        col("previous.produced_at").alias("previous_at"),
    )
    has_jumped = exceeds_percent_change(
        threshold_pct, col("price"), col("previous_price")
    )
    return with_previous.filter(has_jumped & (col("produced_at") > col("previous_at")))
