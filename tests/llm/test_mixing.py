"""Test source mixing targets and per-document inclusion probabilities. Generated texts are synthetic."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricelake.llm import queries
from pricelake.llm.mixing import (
    MixSettings,
    mix_sources,
    named_weights,
    pivotal_sample,
    plan_mix,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    fetch_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import to_multiset

pytestmark = pytest.mark.usefixtures("without_python_tasks")


def reference_targets(sizes):
    """Allocate 150% of the total size by weight, redistributing until no source exceeds 2x its size."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name for name, weight in weights.items() if scale * weight > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | {name: scale * weight for name, weight in weights.items()}
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


def assert_meets_targets(plan, texts):
    rows_by_source = defaultdict(list)
    for row in plan:
        assert (
            row.size == len(split_words(texts[row.doc_id]))
            and row.taken == row.copies * row.size
        )
        rows_by_source[row.source].append(row)
    assert len(plan) == len(texts)
    sizes = {
        name: sum(row.size for row in rows) for name, rows in rows_by_source.items()
    }
    for name, target in reference_targets(sizes).items():
        rows = rows_by_source[name]
        assert all(
            (r.source_size, r.target) == pytest.approx((sizes[name], target))
            for r in rows
        )
        assert all(
            abs(row.copies - target / sizes[name]) < 1 for row in rows if row.size
        )
        assert (
            abs(sum(r.taken for r in rows) - target)
            <= max(r.size for r in rows) / 2 + 1e-6
        )


def test_corpus_mix_meets_targets(spark, corpus_dir):
    texts = dict(fetch_rows(corpus_dir, "SELECT doc_id, text FROM documents"))
    assert_meets_targets(queries.mixed_sources(spark, corpus_dir).collect(), texts)


def test_skewed_sources_and_edge_case_rows_meet_targets_regardless_of_partitioning(
    spark,
):
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, *("w " * rng.randint(1, 30) for _ in range(9000))]
    names = ["hot", None, "", "Z", "é", "￿", "\U0001d400"]
    sources = ["silent"] * 3 + rng.choices(
        names, [60, 9, 1, 15, 2, 8, 5], k=len(texts) - 3
    )
    docs_df = add_conflicting_columns(make_documents_df(spark, texts, sources))
    plan = plan_mix(docs_df, queries.MIX).collect()
    assert_meets_targets(plan, dict(enumerate(texts)))
    assert to_multiset(plan_mix(docs_df.repartition(7), queries.MIX)) == Counter(
        map(tuple, plan)
    )


def test_pivotal_sample_preserves_inclusion_probability_regardless_of_size(spark):
    units_df = spark.range(30_000).selectExpr(
        "'only' AS source",
        "xxhash64(id) AS lot",
        "1 + id % 2 * 49 AS size",
        "0.1D + id % 3 * 0.35 AS chance",
    )
    sampled_df = units_df.join(pivotal_sample(units_df, 30_000), "lot")
    for (_, probability), count in to_multiset(sampled_df, "size", "chance").items():
        assert count / 5000 == pytest.approx(probability, abs=0.025)
    expected = units_df.agg(F.sum(col("size") * col("chance"))).first()[0]
    assert sampled_df.agg(F.sum("size")).first()[0] == pytest.approx(expected, abs=25)


def test_upsamples_and_drops_whole_rows(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "c d"),
        (2, None),
        (3, "e f g h i j"),
        (4, "k " * 6),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows, ["up"] * 4 + [None, "unwanted"])
    )
    settings = MixSettings(named_weights({"up": 2, None: 1}))
    mixed_df = mix_sources(docs_df, settings)
    assert mixed_df.dtypes == docs_df.dtypes
    assert to_multiset(mixed_df, "doc_id") == {(1,): 4, (None,): 2, (3,): 1}
    assert mix_sources(docs_df.limit(0), settings).isEmpty()
    assert mix_sources(docs_df, MixSettings(named_weights({}))).isEmpty()


@pytest.mark.parametrize("budget", [0.4, 1.5])
def test_splits_large_duplicate_group_to_meet_target(spark, budget):
    rows = (
        [(0, "a b c")] * 2001
        + [(None, "d e")] * 7
        + [(n, "f g h i") for n in range(1, 50)]
    )
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))
    settings = MixSettings(named_weights({"web": 1}), budget=budget)
    plan = plan_mix(docs_df, settings).collect()
    assert len(plan) == len(rows) and all(abs(row.copies - budget) < 1 for row in plan)
    assert sum(row.taken for row in plan) == pytest.approx(plan[0].target, abs=2)

    mixed_df = mix_sources(docs_df, settings)
    assert mixed_df.dtypes == docs_df.dtypes
    assert to_multiset(mixed_df, "doc_id") == Counter(
        (row.doc_id,) for row in plan for _ in range(row.copies)
    )


def test_sampling_rows_differing_only_in_extra_columns_is_independent_of_partitioning(
    spark,
):
    docs_df = spark.range(300).selectExpr(
        "1L AS doc_id", "'a b' AS text", "'web' AS source", "least(id, 200) AS crawl"
    )
    settings = MixSettings(named_weights({"web": 1}), budget=1.5)
    sample_counts = to_multiset(mix_sources(docs_df, settings), "crawl")
    assert sample_counts.total() == 450 and 100 <= sample_counts[200,] <= 200
    assert {sample_counts[crawl,] for crawl in range(200)} == {1, 2}
    assert (
        to_multiset(mix_sources(docs_df.repartition(7), settings), "crawl")
        == sample_counts
    )


def test_thousands_of_sources_get_round_robin_weights_and_meet_targets(spark):
    rng = random.Random(6)
    texts = ["w " * rng.randint(1, 200) for _ in range(4000)]
    docs_df = make_documents_df(
        spark, texts, [f"host{rng.randrange(3000)}" for _ in texts]
    )
    assert_meets_targets(
        plan_mix(docs_df, queries.MIX).collect(), dict(enumerate(texts))
    )
