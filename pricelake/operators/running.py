"""Running aggregates over skewed keys with too many rows for one task.

A plain window sorts all rows of a key in one task. Here each key is split into consecutive slices.
Each slice is pre-aggregated to one total, a small window over the totals computes each slice's
carry-over from the others, and the carry-over is prepended to that slice's window as an extra row.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, desc, lit, spark_partition_id

from pricelake.session import checkpoint_reliably


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over the rows preceding or following the current row.

    ``combine`` must also merge its own partial results, as ``sum``, ``min`` and ``max`` do.
    """

    combine: Callable[[str], Column]
    value: Column
    direction: Callable[[str], Column]


def agg_preceding(combine: Callable[[str], Column], value: Column) -> RunningAggregate:
    """Aggregate over all preceding rows with the same key, excluding the current row."""
    return RunningAggregate(combine, value, asc)


def agg_following(combine: Callable[[str], Column], value: Column) -> RunningAggregate:
    """Aggregate over all following rows with the same key, excluding the current row."""
    return RunningAggregate(combine, value, desc)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slices: Column,
    **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregate columns, each null where its window frame is empty.

    ``order`` must be unique within a key, and ``slices`` must be non-decreasing in that order. Null
    keys form one group.
    """
    sliced_df = df.withColumns(
        {"_slice": slices} | {name: agg.value for name, agg in columns.items()}
    )
    slice_totals_df = sliced_df.groupBy(*keys, "_slice").agg(
        *(agg.combine(name).alias(name) for name, agg in columns.items())
    )
    carry_over_df = slice_totals_df.withColumns(
        _build_window_aggregates(columns, keys, [], ["_slice"])
    )
    combined_df = sliced_df.withColumn("_own", lit(True)).unionByName(
        carry_over_df.withColumn("_own", lit(False)), allowMissingColumns=True
    )
    running_df = combined_df.withColumns(
        _build_window_aggregates(columns, [*keys, "_slice"], ["_own"], order)
    )
    return running_df.filter("_own").drop("_slice", "_own")


def _build_window_aggregates(
    columns: dict[str, RunningAggregate],
    keys: Sequence[str],
    order_prefix: Sequence[str],
    order: Sequence[str],
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: agg.combine(name).over(
            window.orderBy(*order_prefix, *map(agg.direction, order))
        )
        for name, agg in columns.items()
    }


def with_balanced_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a ``slice_no`` for `with_running_aggregates` when no time period bounds a key's rows.

    Range partition boundaries are sampled, so the result is checkpointed to keep them stable.
    """
    partitioned_df = df.repartitionByRange(*keys, *order)
    return checkpoint_reliably(
        partitioned_df.withColumn("slice_no", spark_partition_id())
    )
