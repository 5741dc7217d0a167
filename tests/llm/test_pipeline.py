"""Test each corpus pipeline stage on the previous stage's output. Added rows are synthetic."""

from collections import Counter

from pyspark.sql.functions import col

import corpus_pipeline
from pricelake.llm.near_duplicates import SimilaritySettings
from pricelake.llm.queries import read_corpus_table
from pricelake.session import stored
from tests.llm import test_decontamination, test_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    fetch_rows,
    add_conflicting_columns,
)
from tests.llm.test_sharding import assert_balanced_and_contiguous


def test_each_stage_correctly_processes_previous_stage_output(spark, corpus_dir):
    corpus_df = read_corpus_table(spark, corpus_dir, "documents").filter(
        col("doc_id") < 500
    )
    edge_case_df = make_documents_df(
        spark, enumerate(EDGE_CASE_TEXTS, 10_000), [None] * len(EDGE_CASE_TEXTS)
    )
    stage_dfs = [
        add_conflicting_columns(
            corpus_df.union(edge_case_df).union(corpus_df.filter("doc_id < 5"))
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(doc_id for (doc_id,) in df.select("doc_id").collect())
        for df in stage_dfs
    )

    labels = [row for row in fetch_rows(corpus_dir, "FROM labels") if row[0] in raw]
    assert sum(
        (doc_id in filtered) != quality for doc_id, quality, _ in labels
    ) <= 0.02 * len(labels)
    clusters = test_near_duplicates.brute_force_clusters(
        stage_dfs[1], SimilaritySettings()
    )
    assert deduplicated == Counter(
        doc_id for doc_id, *_, is_kept in clusters if is_kept
    )
    texts = stage_dfs[2].select("doc_id", "text").collect()
    benchmark_items = fetch_rows(corpus_dir, "FROM benchmark")
    contaminated_ids = {
        doc_id
        for doc_id, *_ in test_decontamination.brute_force_overlaps(
            texts, benchmark_items
        )
    }
    assert (
        contaminated_ids and set(decontaminated) == set(deduplicated) - contaminated_ids
    )
    assert set(mixed) <= set(decontaminated) and set(mixed.values()) == {1, 2}
    assert sharded == mixed
    assert_balanced_and_contiguous(stage_dfs[-1].select("shard", "slot").collect(), 16)


def test_empty_tables_return_no_rows(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = read_corpus_table(spark, corpus_dir, name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and result.columns[-2:] == ["shard", "slot"]
