"""Tests for shard balance, hash ring placement and resharding. Constructed rows are synthetic."""

from bisect import bisect_left
from collections import Counter
from math import ceil
from zlib import crc32

import pytest
from pyspark.sql.functions import lit, xxhash64

from pricelake.llm import queries
from pricelake.llm.sharding import (
    VirtualNode,
    assign_shards,
    build_ring,
    allocate_arcs,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    fetch_rows,
    add_conflicting_columns,
)
from tests.support import to_multiset


def assert_balanced_and_contiguous(rows, num_shards):
    shard_sizes = Counter(row.shard for row in rows)
    assert all(
        abs(shard_sizes[shard] - len(rows) / num_shards) < 1
        for shard in range(num_shards)
    )
    assert {(row.shard, row.slot) for row in rows} == {
        (s, n) for s in shard_sizes for n in range(shard_sizes[s])
    }


def get_shard_assignments(df, num_shards, **options):
    return dict(
        assign_shards(df, num_shards, "id", **options).select("id", "shard").collect()
    )


def test_corpus_layout_is_balanced_with_correct_sizes_and_checksums(spark, corpus_dir):
    rows = queries.shard_layout(spark, corpus_dir).collect()
    assert_balanced_and_contiguous(rows, 16)
    texts = fetch_rows(
        corpus_dir, "SELECT doc_id, encode(coalesce(text, '')) FROM documents"
    )
    assert {row[:3] for row in rows} == {
        (n, len(data) + 1, crc32(data)) for n, data in texts
    }


def test_rows_are_assigned_to_first_clockwise_shard_with_capacity(spark):
    ring = build_ring(8, 4)
    keys = spark.range(3000).withColumn("position", xxhash64("id"))
    rows = assign_shards(keys, 8, "id", slack=0.1, virtual_nodes=4).collect()
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        max(shard_sizes.values())
        == ceil(1.1 * 3000 / 8)
        > min(shard_sizes.values()) + 1
    )
    for row in rows:
        node_index = bisect_left(ring, (row.position,))
        clockwise = [node.shard for node in ring[node_index:] + ring[:node_index]]
        assert all(
            shard_sizes[shard] >= 412
            for shard in clockwise[: clockwise.index(row.shard)]
        )


def test_overflow_wraps_around_hash_ring():
    ring = [VirtualNode(-5, 0), VirtualNode(0, 1), VirtualNode(5, 2)]
    allocations = allocate_arcs(ring, {0: 1, 2: 5}, [2, 2, 2])
    assert allocations == [
        (0, 0, 1, 0, 0),
        (2, 0, 2, 2, 0),
        (2, 2, 3, 0, 1),
        (2, 3, 5, 1, 0),
    ]


@pytest.mark.parametrize("slack, most_moved", [(0.0, 0.13), (0.25, 0.075)])
def test_adding_a_shard_or_rows_reassigns_few_rows(spark, slack, most_moved):
    before = get_shard_assignments(spark.range(20_000), 16, slack=slack)
    for df, num_shards in ((spark.range(20_000), 17), (spark.range(21_000), 16)):
        after = get_shard_assignments(df, num_shards, slack=slack)
        assert (
            sum(after[key] != shard for key, shard in before.items())
            < most_moved * 20_000
        )


def test_hot_keys_and_edge_case_rows_get_same_slots_after_repartitioning(
    spark, tmp_path
):
    rows = [(1, "same")] * 300 + [(None, f"text {n}") for n in range(300)]
    docs = make_documents_df(
        spark, rows + [*enumerate(EDGE_CASE_TEXTS * 2), *enumerate(EDGE_CASE_TEXTS)]
    )
    docs = add_conflicting_columns(docs).withColumn("Shard", lit("old"))
    sharded_df = assign_shards(docs, 7)
    assert sharded_df.columns == [*docs.columns[:-1], "shard", "slot"]
    assert_balanced_and_contiguous(sharded_df.collect(), 7)
    assert to_multiset(sharded_df, "doc_id", "text") == to_multiset(
        docs, "doc_id", "text"
    )

    write_shards(assign_shards(docs.repartition(5), 7), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    columns = ["doc_id", "text", "shard", "slot"]
    assert to_multiset(written_df, *columns) == to_multiset(sharded_df, *columns)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 4).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), 0)
