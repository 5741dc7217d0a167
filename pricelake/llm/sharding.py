"""Assign rows to shards using consistent hashing with bounded loads.

Each shard owns many virtual nodes on a hash ring, and a row maps to the next node clockwise from
its key's hash. If that shard is full, the row overflows clockwise to the first node whose shard has
spare capacity (Mirrokni, Thorup and Zadimoghaddam, 2018). No shard exceeds its capacity, and most
rows keep their assignment when rows or shards are added.

An arc is the hash range between two adjacent nodes. All rows in an arc follow the same probe
sequence, so overflow is computed from per-arc row counts. Each row's rank within its arc then
determines its shard.
"""

from collections import deque
from collections.abc import Mapping
from hashlib import blake2b
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from pricelake.llm.joins import whole_row_hash
from pricelake.operators.copies import count_duplicates, replicate_rows
from pricelake.operators.running import agg_preceding, with_running_aggregates

_SLICE_BITS = 6
_SKEWED_ARC_FACTOR = 20


class VirtualNode(NamedTuple):
    """A position on the signed 64-bit hash ring and the shard that owns it."""

    position: int
    shard: int


class ShardAllocation(NamedTuple):
    """A half-open range of row ranks within an arc, with its target shard and starting slot."""

    arc: int
    first_rank: int
    end_rank: int
    shard: int
    first_slot: int


def assign_shards(
    df: DataFrame,
    shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Each shard holds at most ``1 + slack`` times the mean row count, rounded up. With zero slack,
    shard sizes differ by at most one row; more slack reassigns fewer rows when the input changes.

    The result is independent of input order and partitioning. Null keys are treated like any other
    key. Rows with duplicate keys, including exact duplicates, each get their own slot and may
    overflow into different shards. All columns are preserved, except that existing ``shard`` and
    ``slot`` columns are replaced. Empty input produces an empty result.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    ring = build_ring(shards, virtual_nodes)
    hashed_df = df.select(
        struct("*").alias("row"),
        xxhash64(key).alias("position"),
        whole_row_hash(df).alias("lot"),
    )
    with_arc_df = _with_arc(hashed_df, ring)
    arc_counts = dict(with_arc_df.groupBy("arc").count().collect())
    allocations = allocate_arcs(
        ring,
        arc_counts,
        compute_shard_capacities(sum(arc_counts.values()), shards, slack),
    )

    rank = col("rank")
    return (
        _with_rank(with_arc_df, arc_counts, len(ring))
        .join(_broadcast_lookup_table(df, ShardAllocation._fields, allocations), "arc")
        .filter((rank >= col("first_rank")) & (rank < col("end_rank")))
        .select(
            *(
                col("row")[c].alias(c)
                for c in df.columns
                if c.lower() not in ("shard", "slot")
            ),
            col("shard").cast("int"),
            (col("first_slot") + rank - col("first_rank")).alias("slot"),
        )
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard and sorted by slot, allowing multiple tasks per shard."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def build_ring(shards: int, virtual_nodes: int) -> list[VirtualNode]:
    """Return all virtual nodes in ring order. A shard's nodes are independent of other shards."""

    def hash_node(shard: int, node: int) -> int:
        digest = blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big", signed=True)

    return sorted(
        VirtualNode(hash_node(s, n), s)
        for s in range(shards)
        for n in range(virtual_nodes)
    )


def compute_shard_capacities(n_rows: int, shards: int, slack: float) -> list[int]:
    """Return the maximum row count for each shard."""
    base_capacity, remainder = divmod(n_rows + ceil(n_rows * slack), shards)
    return [base_capacity + (shard < remainder) for shard in range(shards)]


def allocate_arcs(
    ring: list[VirtualNode], arc_counts: Mapping[int, int], capacities: list[int]
) -> list[ShardAllocation]:
    """Allocate each arc's rows to its own virtual node first, overflowing to subsequent nodes.

    Each allocation exhausts an arc or fills a shard, so there are at most
    ``len(ring) + len(capacities)`` allocations.
    """
    loads = [0] * len(capacities)
    pending = deque((arc, arc, 0) for arc in sorted(arc_counts))
    allocations = []
    while pending:
        arc, node_index, n_assigned = pending.popleft()
        shard = ring[node_index].shard
        n_rows = min(arc_counts[arc] - n_assigned, capacities[shard] - loads[shard])
        if n_rows:
            allocations.append(
                ShardAllocation(
                    arc, n_assigned, n_assigned + n_rows, shard, loads[shard]
                )
            )
            loads[shard] += n_rows
        if n_assigned + n_rows < arc_counts[arc]:
            pending.append((arc, (node_index + 1) % len(ring), n_assigned + n_rows))
    return allocations


def _with_arc(df: DataFrame, ring: list[VirtualNode]) -> DataFrame:
    """Replace ``position`` with ``arc``, the index of the next virtual node clockwise.

    The ring is bucketed into equal-width sectors of about one node each, which turns the range
    lookup into an equi-join.
    """
    shift = 64 - len(ring).bit_length()
    upper_bounds = [*(node.position for node in ring), 2**63 - 1]
    lower_bounds = [-(2**63), *(node.position + 1 for node in ring)]
    sector_ranges = [
        (sector, low, high, arc % len(ring))
        for arc, (low, high) in enumerate(zip(lower_bounds, upper_bounds))
        for sector in range(low >> shift, (high >> shift) + 1)
    ]
    return (
        df.withColumn("sector", shiftright("position", shift))
        .join(
            _broadcast_lookup_table(
                df, ("sector", "low", "high", "arc"), sector_ranges
            ),
            "sector",
        )
        .filter(col("position").between(col("low"), col("high")))
        .select("arc", "lot", "row")
    )


def _with_rank(df: DataFrame, arc_counts: Mapping[int, int], n_arcs: int) -> DataFrame:
    """Add a zero-based ``rank`` within each arc, partitioning the sort by row hash prefix.

    Only a hot key makes an arc much larger than the mean. Hash partitioning cannot split exact
    duplicates, so in skewed arcs they are collapsed into one row with a count before ranking.
    """
    skew_threshold = _SKEWED_ARC_FACTOR * max(1, sum(arc_counts.values()) / n_arcs)
    skewed_arcs = [arc for arc, n_rows in arc_counts.items() if n_rows > skew_threshold]
    counted_df = df.withColumn("copies", lit(1).cast("bigint"))
    if skewed_arcs:
        is_skewed = col("arc").isin(skewed_arcs)
        deduplicated_df = count_duplicates(df.filter(is_skewed), df.columns)
        counted_df = counted_df.filter(~is_skewed).unionByName(deduplicated_df)
    ranked_df = with_running_aggregates(
        counted_df,
        keys=["arc"],
        order=["lot"],
        slices=shiftright("lot", 64 - _SLICE_BITS),
        before=agg_preceding(F.sum, col("copies")),
    )
    expanded_df = (
        replicate_rows(ranked_df, "copies")
        if skewed_arcs
        else ranked_df.withColumn("copy_no", lit(1))
    )
    return expanded_df.withColumn("rank", zeroifnull("before") + col("copy_no") - 1)


def _broadcast_lookup_table(
    df: DataFrame, col_names: tuple[str, ...], rows: list[tuple]
) -> DataFrame:
    """Broadcast an integer lookup table in ``df``'s session. Its size is bounded by the ring size."""
    columns = {
        c: pa.array([row[i] for row in rows], pa.int64())
        for i, c in enumerate(col_names)
    }
    return broadcast(df.sparkSession.createDataFrame(pa.table(columns)))
