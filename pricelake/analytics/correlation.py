"""Find companies with correlated log returns.

Each pair is correlated over its shared dates only, so per-series statistics cannot prune pairs.
To avoid materialising every candidate pair as a row, companies are packed into blocks by trading
period. Each pair of blocks with enough date overlap is evaluated with a few matrix multiplications
in one task, which emits only the company pairs that meet the thresholds.

Each block is replicated to half of the other blocks. To minimise shuffle size, blocks store
compressed matrices of integer prices, and the receiving task computes the returns. Each matrix
holds the companies for one multiplication, so intermediate arrays don't grow with block size.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    unix_date,
    zeroifnull,
)

from pricelake.operators.components import (
    find_connected_components,
    find_local_components,
)
from pricelake.operators.keys import join_null_safe
from pricelake.session import checkpoint_reliably, stored

COMPANIES_PER_BLOCK = 4000

_COMPANIES_PER_MATRIX = 500
# Guard against catastrophic cancellation: if a centred sum of squares is below this fraction of
# the raw sum, the correlation is recomputed from mean-centred values.
_CANCELLATION_TOLERANCE = 1e-4
_BLOCK_SCHEMA = (
    "block int, companies array<string>, days array<int>, prices array<binary>"
)


class CorrelationEdges(NamedTuple):
    """Edge list of correlated pairs, where ``first`` and ``second`` hold row indices."""

    first: np.ndarray
    second: np.ndarray
    shared_days: np.ndarray
    correlation: np.ndarray


def find_correlated_pairs(
    closes: DataFrame,
    min_days: int = 60,
    min_correlation: float = 0.8,
    block_size: int = COMPANIES_PER_BLOCK,
) -> DataFrame:
    """Return company pairs that reach ``min_correlation`` over at least ``min_days`` shared returns."""

    def build_pair_columns(companies: pa.Array, edges: CorrelationEdges) -> list:
        return [companies.take(edges.first), companies.take(edges.second), *edges[2:]]

    schema = "a string, b string, shared_days bigint, correlation double"
    return _map_correlation_edges(
        closes, min_days, min_correlation, block_size, build_pair_columns, schema
    ).selectExpr(
        "least(a, b) AS company_a",
        "greatest(a, b) AS company_b",
        "shared_days",
        "correlation",
    )


def find_comovement_groups(
    closes: DataFrame,
    min_days: int = 60,
    min_correlation: float = 0.8,
    block_size: int = COMPANIES_PER_BLOCK,
) -> DataFrame:
    """Find connected components of correlated companies, labelled by their minimum company name.

    Each matrix multiplication emits at most one edge per company, so a large, dense component
    does not produce a quadratic number of edges per multiplication.
    """

    def build_spanning_forest(companies: pa.Array, edges: CorrelationEdges) -> list:
        root_indices = find_local_components(len(companies), edges.first, edges.second)
        non_root_indices = np.flatnonzero(root_indices != np.arange(len(companies)))
        return [
            companies.take(non_root_indices),
            companies.take(root_indices[non_root_indices]),
        ]

    forest_edges = _map_correlation_edges(
        closes,
        min_days,
        min_correlation,
        block_size,
        build_spanning_forest,
        "a string, b string",
    )
    components = find_connected_components(forest_edges)
    members = (
        closes.select("company")
        .distinct()
        .join(components, col("company") == col("node"), "left")
        .select("company", coalesce("root", "company").alias("group_name"))
    )
    non_root_counts = components.groupBy(col("root").alias("group_name")).count()
    return join_null_safe(members, non_root_counts, ["group_name"], "left").select(
        "company", "group_name", (zeroifnull("count") + 1).alias("group_size")
    )


def block_pairs(closes: DataFrame, min_days: int, block_size: int) -> DataFrame:
    """Return each pair of packed blocks with enough date overlap as ``left`` and ``right``.

    To generate each pair once, a block is paired with itself and the next ``num_blocks // 2``
    blocks, modulo the number of blocks.
    """
    point = struct(unix_date("close_date").alias("day"), "close_price")
    series = closes.groupBy("company").agg(
        sort_array(collect_list(point)).alias("points")
    )
    series = checkpoint_reliably(series.filter(size("points") > min_days))
    parallelism = closes.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(series.count() / block_size), parallelism) | 1

    last_month = expr("element_at(points, -1).day div 30")
    first_day = expr("points[0].day")
    by_period = series.repartitionByRange(num_blocks, last_month, first_day, "company")
    blocks = stored(
        by_period.withColumn("block", spark_partition_id()).mapInArrow(
            _pack_block, _BLOCK_SCHEMA
        )
    )

    date_ranges = blocks.select("block", array_min("days"), array_max("days"))
    candidate_pairs = (
        date_ranges.toDF("block", "first", "last")
        .withColumn("step", explode(sequence(lit(0), lit(num_blocks // 2))))
        .withColumn("partner", (col("block") + col("step")) % num_blocks)
        .join(date_ranges.toDF("partner", "partner_first", "partner_last"), "partner")
        .filter(
            least("last", "partner_last") - greatest("first", "partner_first")
            >= min_days
        )
    )
    packed_blocks = blocks.select("block", struct("*").alias("packed"))
    left_blocks = packed_blocks.toDF("block", "left").join(
        candidate_pairs.select("block", "partner"), "block"
    )
    right_blocks = (
        packed_blocks.toDF("partner", "right")
        .repartitionById(num_blocks, "partner")
        .hint("shuffle_hash")
    )
    return (
        left_blocks.repartitionById(num_blocks, "partner")
        .join(right_blocks, "partner")
        .select("left", "right")
    )


def _map_correlation_edges(
    closes: DataFrame,
    min_days: int,
    min_correlation: float,
    block_size: int,
    build_columns: Callable[[pa.Array, CorrelationEdges], list],
    schema: str,
) -> DataFrame:
    """Map the edges from each matrix multiplication to output columns using ``build_columns``."""
    columns = [field.split()[0] for field in schema.split(",")]

    def correlate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right in (pair for batch in batches for pair in zip(*batch.columns)):
            is_same_block = left["block"] == right["block"]
            days = np.intersect1d(left["days"].values, right["days"].values)
            companies = pa.concat_arrays(
                [left["companies"].values, right["companies"].values]
            )
            right_returns = list(_iter_block_returns(right, days))
            for i, x in (
                right_returns if is_same_block else _iter_block_returns(left, days)
            ):
                for j, y in right_returns:
                    if is_same_block and j < i:
                        continue
                    edges = _links(
                        x, y, is_same_block and i == j, min_days, min_correlation
                    )
                    second_indices = edges.second + len(left["companies"]) + j
                    edges = edges._replace(first=edges.first + i, second=second_indices)
                    yield pa.record_batch(
                        build_columns(companies, edges), names=columns
                    )

    return block_pairs(closes, min_days, block_size).mapInArrow(
        correlate_blocks, schema
    )


def _pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's series into one block whose matrices share the same date columns."""
    input_batches = list(batches)
    if not input_batches:
        return
    series = pa.Table.from_batches(input_batches)
    chunk_size = _COMPANIES_PER_MATRIX
    chunks = [
        series["points"].slice(offset, chunk_size)
        for offset in range(0, len(series), chunk_size)
    ]
    chunk_days = (
        chunk.combine_chunks().flatten().field("day").unique() for chunk in chunks
    )
    days = reduce(np.union1d, chunk_days, np.empty(0, np.int32))
    compressed = [_compress_prices(chunk.combine_chunks(), days) for chunk in chunks]
    row = {
        "companies": [series["company"].to_pylist()],
        "days": [days],
        "prices": [compressed],
    }
    yield pa.record_batch({"block": input_batches[0]["block"][:1], **row})


def _compress_prices(points: pa.ListArray, days: np.ndarray) -> bytes:
    """Encode series as a byte-shuffled, zstd-compressed price matrix, with 0 for missing prices."""
    row_indices = np.repeat(np.arange(len(points)), points.value_lengths())
    price_days, prices = (field.to_numpy() for field in points.flatten().flatten())
    matrix = np.zeros((len(points), len(days)), "<i8")
    matrix[row_indices, np.searchsorted(days, price_days)] = prices
    return pa.compress(
        matrix.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _iter_block_returns(
    block: pa.StructScalar, days: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the company offset and the log returns on ``days`` for each matrix in a block."""
    block_days = block["days"].values.to_numpy()
    chunk_size = _COMPANIES_PER_MATRIX
    num_companies = len(block["companies"])
    day_indices = np.searchsorted(block_days, days)
    for offset, compressed in zip(range(0, num_companies, chunk_size), block["prices"]):
        shape = min(chunk_size, num_companies - offset), len(block_days)
        yield offset, _unpack_log_returns(compressed.as_buffer(), shape)[:, day_indices]


def _unpack_log_returns(compressed: pa.Buffer, shape: tuple[int, int]) -> np.ndarray:
    """Decompress a price matrix and compute log returns, with NaN for missing returns."""
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 8 * math.prod(shape), "zstd"), np.uint8
    )
    prices = byte_planes.reshape(8, -1).T.copy().view("<i8").reshape(shape)
    prices = np.where(prices > 0, prices, np.nan)
    last_valid_indices = np.maximum.accumulate(
        np.where(prices > 0, np.arange(shape[1]), 0), axis=1
    )
    returns = np.full(shape, np.nan)
    returns[:, 1:] = np.log(
        prices[:, 1:] / np.take_along_axis(prices, last_valid_indices[:, :-1], axis=1)
    )
    return returns


def _links(
    left: np.ndarray,
    right: np.ndarray,
    is_same_matrix: bool,
    min_days: int,
    min_correlation: float,
) -> CorrelationEdges:
    x = np.nan_to_num(left)
    mask_x = np.isfinite(left).astype(float)
    y = np.nan_to_num(right).T
    mask_y = np.isfinite(right).astype(float).T

    shared_days = mask_x @ mask_y
    sum_x = x @ mask_y
    sum_y = mask_x @ y
    sum_sq_x = x**2 @ mask_y
    sum_sq_y = mask_x @ y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / shared_days
        sq_dev_y = sum_sq_y - sum_y**2 / shared_days
        correlation = (x @ y - sum_x * sum_y / shared_days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )

    eligible = (shared_days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    if is_same_matrix:
        eligible = np.triu(eligible, 1)
    unstable = (sq_dev_x < _CANCELLATION_TOLERANCE * sum_sq_x) | (
        sq_dev_y < _CANCELLATION_TOLERANCE * sum_sq_y
    )
    for i, j in np.argwhere(eligible & unstable):
        correlation[i, j] = _stable_correlation(left[i], right[j])

    i, j = np.nonzero(eligible & (correlation >= min_correlation))
    return CorrelationEdges(
        i, j, shared_days[i, j].astype(np.int64), correlation[i, j].clip(-1, 1)
    )


def _stable_correlation(x: np.ndarray, y: np.ndarray) -> float:
    both_finite = np.isfinite(x + y)
    x, y = x[both_finite], y[both_finite]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else np.nan
