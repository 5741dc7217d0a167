"""Remove price outliers by sigma clipping within each symbol and month.

Clipping only ever narrows a price range, so it works on counts per distinct price. Sums of squared
64-bit prices overflow Spark's decimals, so the bounds for groups that may contain outliers are
computed with Python's arbitrary-precision integers.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    element_at,
    greatest,
    isnotnull,
    isnull,
    lit,
    shiftright,
    sort_array,
    struct,
    trunc,
    try_subtract,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from pricelake.functions.values import widen_to_decimal
from pricelake.operators.columns import with_columns_once
from pricelake.operators.copies import count_duplicates
from pricelake.operators.keys import join_null_safe
from pricelake.session import checkpoint_reliably

# A group with up to this many distinct prices is clipped in a single task.
PRICES_PER_TASK = 50_000

_GROUP_KEYS = ["symbol", "month_start"]
_CLIP_RESULT_TYPE = pa.struct(
    {
        "kept": pa.int64(),
        "removed": pa.int64(),
        "rounds": pa.int32(),
        "low_price": pa.int64(),
        "high_price": pa.int64(),
        "mean_price": pa.float64(),
    }
)
_LIMB_BITS = 32


def clip_price_outliers(
    history: DataFrame, sigmas: int = 3, prices_per_task: int = PRICES_PER_TASK
) -> DataFrame:
    """Remove ticks more than ``sigmas`` standard deviations from the mean, until convergence.

    For each group, return the ``kept`` and ``removed`` tick counts, the number of iterations that
    removed ticks, and the range and mean of the remaining prices.
    """
    valid_ticks = history.where(isnotnull("symbol"))
    ticks = valid_ticks.withColumn("month_start", trunc("produced_at", "month"))
    price_counts = checkpoint_reliably(count_duplicates(ticks, [*_GROUP_KEYS, "price"]))
    large_group_keys = (
        price_counts.groupBy(_GROUP_KEYS)
        .count()
        .where(col("count") > prices_per_task)
        .select(_GROUP_KEYS)
    )
    if large_group_keys.isEmpty():
        return _clip_small_groups(price_counts, sigmas)
    small_groups = _clip_small_groups(
        join_null_safe(price_counts, large_group_keys, _GROUP_KEYS, "left_anti"), sigmas
    )
    large_groups = _clip_large_groups(
        join_null_safe(price_counts, large_group_keys, _GROUP_KEYS, "left_semi"), sigmas
    )
    return small_groups.unionByName(large_groups)


def _compute_clip_bounds(
    count: int, total: int, sum_sq: int, sigmas: int
) -> tuple[int, int]:
    """Return the min and max integer price within ``sigmas`` standard deviations of the mean."""
    scaled_margin = math.isqrt(sigmas**2 * (count * sum_sq - total**2))
    return -((scaled_margin - total) // count), (total + scaled_margin) // count


def _clip_group(prices: list[int], frequencies: list[int], sigmas: int) -> tuple:
    """Compute one group's `_CLIP_RESULT_TYPE` fields using prefix sums over its ascending prices."""
    prefix_sums = [
        [0, *accumulate(n * p**k for p, n in zip(prices, frequencies))]
        for k in (0, 1, 2)
    ]
    start, end, iterations = 0, len(prices), 0
    while True:
        count, total, sum_sq = (prefix[end] - prefix[start] for prefix in prefix_sums)
        low, high = _compute_clip_bounds(count, total, sum_sq, sigmas)
        if low <= prices[start] and prices[end - 1] <= high:
            return (
                count,
                sum(frequencies) - count,
                iterations,
                prices[start],
                prices[end - 1],
                total / count,
            )
        start, end = bisect_left(prices, low, start, end), bisect_right(
            prices, high, start, end
        )
        iterations += 1


def _clip_small_groups(price_counts: DataFrame, sigmas: int) -> DataFrame:
    """Clip each small group to convergence in a UDF, skipping those known to have no outliers."""

    @arrow_udf(from_arrow_type(_CLIP_RESULT_TYPE))
    def clip(prices: pa.Array, frequencies: pa.Array) -> pa.Array:
        groups = _iter_list_rows(prices.drop_null(), frequencies.drop_null())
        results = pa.array(
            [_clip_group(*group, sigmas) for group in groups], _CLIP_RESULT_TYPE
        )
        needs_clipping = prices.is_valid().to_numpy(zero_copy_only=False)
        return results.take(pa.array(needs_clipping.cumsum() - 1, mask=~needs_clipping))

    counts = sort_array(collect_list(struct("price", "copies"))).alias("counts")
    groups = price_counts.groupBy(_GROUP_KEYS).agg(counts)
    prechecked_groups = with_columns_once(
        groups, whole=_result_if_no_outliers(col("counts"), sigmas)
    )
    counts_to_clip = when(isnull("whole"), col("counts"))
    result = coalesce("whole", clip(counts_to_clip["price"], counts_to_clip["copies"]))
    return prechecked_groups.withColumn("outcome", result).select(
        *_GROUP_KEYS, "outcome.*"
    )


def _result_if_no_outliers(counts: Column, sigmas: int) -> Column:
    """Return a group's `_CLIP_RESULT_TYPE` struct if 64-bit sums rule out outliers, else null."""
    low = counts[0]["price"]
    high = element_at(counts, -1)["price"]
    count = aggregate(counts["copies"], lit(0).cast("bigint"), lambda acc, x: acc + x)

    def update_moments(acc: Column, item: Column) -> Column:
        offset = item["price"] - low
        frequency = item["copies"]
        return array(
            acc[0] + frequency,
            acc[1] + frequency * offset,
            acc[2] + frequency * offset * offset,
        )

    def build_result(acc: Column) -> Column:
        tick_count, total, sum_sq = acc[0], acc[1], acc[2]
        max_scaled_dev = greatest(tick_count * (high - low) - total, total)
        mean = (widen_to_decimal(low) * tick_count + total).cast("double") / tick_count
        result = struct(tick_count, lit(0), lit(0), low, high, mean).cast(
            from_arrow_type(_CLIP_RESULT_TYPE)
        )
        return when(
            max_scaled_dev * max_scaled_dev
            <= sigmas**2 * (tick_count * sum_sq - total * total),
            result,
        )

    fits_int64 = try_subtract(high, low).cast("double") * count * sigmas < 2**31
    return when(
        fits_int64,
        aggregate(
            counts, lit([0, 0, 0]).cast("array<bigint>"), update_moments, build_result
        ),
    )


def _clip_large_groups(price_counts: DataFrame, sigmas: int) -> DataFrame:
    """Narrow each large group's ``allowed`` range with one distributed aggregation per iteration."""

    @arrow_udf("array<bigint>")
    def narrow_bounds(*moments: pa.Array) -> pa.Array:
        bounds = []
        for min_price, max_price, count, total, *limbs in _iter_rows(*moments):
            sum_sq = sum(int(limb) << (_LIMB_BITS * i) for i, limb in enumerate(limbs))
            low, high = _compute_clip_bounds(count, int(total), sum_sq, sigmas)
            bounds.append([max(low, min_price), min(high, max_price)])
        return pa.array(bounds, pa.list_(pa.int64()))

    moments = _moment_aggregates()

    def summarise(df: DataFrame, tick_count: Column, iterations: Column) -> DataFrame:
        aggregates = moments | {"ticks": tick_count, "rounds": iterations}
        groups = df.groupBy(_GROUP_KEYS).agg(
            *(v.alias(name) for name, v in aggregates.items())
        )
        return groups.withColumn("allowed", narrow_bounds(*moments))

    has_converged = col("allowed") == array("low_price", "high_price")
    groups = checkpoint_reliably(summarise(price_counts, F.sum("copies"), lit(0)))
    while not (unconverged_groups := groups.where(~has_converged)).isEmpty():
        inliers = join_null_safe(price_counts, unconverged_groups, _GROUP_KEYS).where(
            "price BETWEEN allowed[0] AND allowed[1]"
        )
        updated_groups = summarise(inliers, F.max("ticks"), F.max("rounds") + 1)
        groups = checkpoint_reliably(
            groups.where(has_converged).unionByName(updated_groups)
        )
    return groups.selectExpr(
        *_GROUP_KEYS,
        "kept",
        "ticks - kept AS removed",
        "rounds",
        "low_price",
        "high_price",
        "double(total) / kept AS mean_price",
    )


def _moment_aggregates() -> dict[str, Column]:
    """Return exact price aggregates, with the sum of squares split into three base-2**32 limbs."""
    price, frequency = col("price"), col("copies")
    low_bits = widen_to_decimal(price.bitwiseAND(2**_LIMB_BITS - 1))
    high_bits = widen_to_decimal(shiftright(price, _LIMB_BITS))
    return {
        "low_price": F.min(price),
        "high_price": F.max(price),
        "kept": F.sum(frequency),
        "total": F.sum(widen_to_decimal(price) * frequency),
        "squares_0": F.sum(low_bits * low_bits * frequency),
        "squares_1": F.sum(low_bits * high_bits * frequency * 2),
        "squares_2": F.sum(high_bits * high_bits * frequency),
    }


def _iter_list_rows(*columns: pa.ListArray) -> Iterator[list[list[int]]]:
    flat_columns = [column.flatten().to_numpy() for column in columns]
    offsets = [0, *accumulate(columns[0].value_lengths().to_pylist())]
    return (
        [values[start:end].tolist() for values in flat_columns]
        for start, end in pairwise(offsets)
    )


def _iter_rows(*columns: pa.Array) -> Iterator[list]:
    return ([value.as_py() for value in row] for row in zip(*columns))
