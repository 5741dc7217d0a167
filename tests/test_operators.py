"""Check that the skew-resistant operators match their naive equivalents."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from pricelake.operators import keys
from pricelake.operators.components import find_connected_components
from pricelake.operators.copies import replicate_rows
from pricelake.operators.latest import latest_prices
from pricelake.operators.running import (
    agg_preceding,
    agg_following,
    with_balanced_slices,
    with_running_aggregates,
)
from tests.support import to_multiset, make_history_df


def test_running_aggregates_over_balanced_slices_match_window_functions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(3)
    data = [
        (rng.choice([None] * 8 + ["a", "b"]), n, rng.choice([None, n, -n]))
        for n in range(600)
    ]
    df = with_balanced_slices(
        session.createDataFrame(data, "k string, n int, v int"), ["k"], ["n"]
    )
    assert max(to_multiset(df, "slice_no").values()) < 250

    value = col("v")
    window = Window.partitionBy("k").orderBy("n")
    expected_df = df.withColumns(
        {
            "before": F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after": F.min(value).over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    aggregates = {
        "before": agg_preceding(F.sum, value),
        "after": agg_following(F.min, value),
    }
    assert to_multiset(
        with_running_aggregates(df, ["k"], ["n"], col("slice_no"), **aggregates)
    ) == to_multiset(expected_df)


def test_replicate_rows_distributes_large_counts_across_partitions(spark):
    counts = {"one": 1, "chunk": 10, "more": 11, "many": 500}
    replicated_df = replicate_rows(
        spark.createDataFrame(counts.items(), "name string, n bigint"), "n", 10
    )
    expected = Counter(
        (name, n + 1) for name, count in counts.items() for n in range(count)
    )
    assert to_multiset(replicated_df, "name", "copy_no") == expected
    assert max(to_multiset(replicated_df, spark_partition_id()).values()) < 250


@pytest.mark.parametrize(
    "limit, expected_rows", [(100, 3), (1, 4)], ids=["few", "many"]
)
def test_keys_are_broadcast_only_within_threshold(
    spark, monkeypatch, limit, expected_rows
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", limit)
    ticks = [("A", 1, "2024-01-03"), ("A", 2, "2024-01-03"), (None, 3, "2024-01-01")]
    existing_df = make_history_df(
        spark, *ticks, ("A", 9, "2024-01-02"), ("A", 9, "2023-01-01")
    )
    candidates_df = keys.prune_to_candidates(
        existing_df,
        make_history_df(spark, *ticks),
        ["symbol", "produced_at"],
        "produced_at",
    )
    assert candidates_df.count() == expected_rows
    assert to_multiset(latest_prices(existing_df), "symbol", "price") == {
        ("A", 2): 1,
        (None, 3): 1,
    }


def test_finds_connected_components_in_chain_ring_and_star_graphs(spark):
    nodes = random.Random(4).sample(range(1000), 400)
    chain = nodes[:250]
    ring = nodes[250:300]
    star = nodes[300:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *((star[0], n) for n in star),
    ]
    expected = Counter(
        (n, min(component))
        for component in (chain, ring, star)
        for n in sorted(component)[1:]
    )
    assert (
        to_multiset(
            find_connected_components(spark.createDataFrame(edges, "a int, b int"))
        )
        == expected
    )
