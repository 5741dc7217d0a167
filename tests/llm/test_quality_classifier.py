"""Tests for co-training accuracy on held-out labels and handling of synthetic edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from pricelake.llm.quality_classifier import (
    CoTrainingSettings,
    apply_model,
    cotrain,
    drop_low_quality,
    score_quality,
)
from pricelake.llm.quality_views import build_document_views
from pricelake.llm.queries import read_corpus_table
from pricelake.session import stored
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    add_conflicting_columns,
)
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_spam_words(seed):
    return [f"{word.upper()}!!$$" for word in generate_words(seed, 60)]


def test_held_out_predictions_are_accurate_and_calibrated(spark, corpus_dir):
    docs, labels = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    scores = score_quality(docs, labels.where(~is_held_out))
    assert scores.count() == docs.count()
    predictions = scores.join(labels.where(is_held_out), "doc_id").toPandas()
    assert (predictions.kept == predictions.quality).mean() >= 0.97
    assert predictions.kept[predictions.quality == 1].mean() >= 0.99
    baseline_mse = np.var(predictions.quality)
    for name in ("score", "content_score", "metadata_score"):
        assert (
            np.mean((predictions[name] - predictions.quality) ** 2) < baseline_mse / 2
        )


def test_cotraining_learns_unlabelled_sources_from_pseudo_labels(spark):
    texts = [
        generate_spam_words(n) if n % 2 else generate_words(n, 60) for n in range(600)
    ]
    sources = [
        "labelled" if n < 200 else "farm" if n % 2 else "library" for n in range(600)
    ]
    labels = spark.createDataFrame([(n, 1 - n % 2) for n in range(200)], LABELS_SCHEMA)

    def build_views(docs):
        return stored(
            build_document_views(
                docs, CoTrainingSettings().row_hash(), ["source"], ["n_chars"]
            )
        )

    def compute_library_margin(model):
        scores = dict(
            apply_model(test_views, model).select("doc_id", "metadata_score").collect()
        )
        return np.log((1 - scores[0]) / (1 - scores[1]))

    train_views = build_views(make_documents_df(spark, texts, sources))
    test_views = build_views(
        make_documents_df(spark, [generate_words(0, 60)] * 2, ["farm", "library"])
    )
    baseline = cotrain(train_views, labels, CoTrainingSettings(exchanges=0))
    cotrained = cotrain(
        train_views, labels, CoTrainingSettings(exchanges=2, pseudo_labels=100)
    )
    assert set(baseline.taught.values()) == {0} and set(cotrained.taught.values()) == {
        200
    }
    assert compute_library_margin(baseline) == pytest.approx(0, abs=1e-6)
    assert compute_library_margin(cotrained) > 0.3


def test_edge_case_rows_are_classified_independently(spark):
    texts = [
        generate_spam_words(n) if n % 4 == 0 else generate_words(n, 60)
        for n in range(80)
    ]
    duplicate_id_rows = [
        (doc_id, text)
        for doc_id in (None, 500)
        for text in (generate_words(500, 60), generate_spam_words(500))
    ]
    edge_case_rows = [(600 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    null_metadata_df = spark.createDataFrame(
        [(700, " ".join(generate_words(700, 60)), None, None, None)], DOCUMENTS_SCHEMA
    )
    docs = add_conflicting_columns(
        make_documents_df(
            spark, [*texts, *duplicate_id_rows, *duplicate_id_rows, *edge_case_rows]
        ).union(null_metadata_df)
    )
    label_rows = [(n, int(n % 4 > 0)) for n in range(80)]
    label_rows += [(1, 1), (2, 0), (3, None), (None, 0), (99, 0)]

    filtered_df = drop_low_quality(
        docs,
        spark.createDataFrame(label_rows, LABELS_SCHEMA),
        CoTrainingSettings(exchanges=1),
    )
    assert filtered_df.dtypes == docs.dtypes
    id_counts = to_multiset(filtered_df, "doc_id")
    assert {n for n in range(80) if id_counts[(n,)]} == {n for n in range(80) if n % 4}
    assert [id_counts[(n,)] for n in (None, 500, 600, 601, 602, 700)] == [
        2,
        2,
        0,
        0,
        0,
        1,
    ]


@pytest.mark.parametrize("votes", [[], [(0, 1)]], ids=["no labels", "one class"])
def test_keeps_non_null_texts_without_negative_labels(spark, votes):
    labels = spark.createDataFrame(votes, LABELS_SCHEMA)
    scores = score_quality(
        make_documents_df(spark, [generate_words(0, 30), generate_spam_words(1), None]),
        labels,
    )
    assert to_multiset(scores, "doc_id", "kept") == {
        (0, True): 1,
        (1, True): 1,
        (2, False): 1,
    }
    assert score_quality(make_documents_df(spark, []), labels).isEmpty()
