"""Tests for text statistics and decision list learning. Edge-case texts are synthetic."""

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql.functions import col

from pricelake.llm import queries
from pricelake.llm.decision_lists import Condition, DecisionList, learn_decision_list
from pricelake.llm.quality_rules import classify_by_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    run_corpus_sql,
    make_ngrams,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, to_multiset

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = make_ngrams(words, 8)
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_statistics_match_reference_sql(spark, corpus_dir):
    columns, expected = run_corpus_sql(corpus_dir, queries.TEXT_STATISTICS_SQL)
    classified_df = queries.rule_verdicts(spark, corpus_dir)
    assert_same_rows(classified_df.select(columns).collect(), expected)
    assert classified_df.where("base_failed AND kept").isEmpty()


def test_edge_case_counts_match_reference_and_only_base_rules_apply_without_labels(
    spark,
):
    at_threshold = generate_words(1, 15) + generate_words(2, 70) + generate_words(1, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        at_threshold,
        at_threshold[:20] + at_threshold[21:],
        generate_words(3, 19),
        generate_words(3, 20),
        "<#é|>",
    ]
    rows = [*enumerate(texts), (None, "a b"), (0, "a b"), (0, "a b")]
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    expected = Counter(
        (doc_id, *reference_counts(text), not reference_counts(text)[-1])
        for doc_id, text in docs.select("doc_id", "text").collect()
    )
    assert (
        to_multiset(classify_by_rules(docs, labels), "doc_id", *COUNT_COLUMNS, "kept")
        == expected
    )
    assert classify_by_rules(make_documents_df(spark, []), labels).isEmpty()


def test_learned_rules_are_accurate_on_held_out_documents(spark, corpus_dir):
    docs, labels = (
        queries.read_corpus_table(spark, corpus_dir, n) for n in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    classified_df = classify_by_rules(docs, labels.where(~is_held_out)).where(
        "NOT base_failed"
    )
    predictions = classified_df.join(labels.where(is_held_out), "doc_id").toPandas()
    assert (predictions.quality == 0).sum() >= 5
    assert (predictions.kept == predictions.quality).mean() >= 0.98


def test_sequential_covering_recovers_conjunctions_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = ~(
        (features.a > 0.8) & (features.b <= 0.5) | (features.c > 0.9)
    ).to_numpy()
    noisy_labels = true_labels ^ (rng.random(6000) < 0.03)
    model = learn_decision_list(
        {name: features[name].to_numpy()[:4000] for name in features},
        noisy_labels[:4000],
    )

    rule_features = [sorted({c.feature for c in rule}) for rule in model.rules]
    assert (
        model.default
        and sorted(rule_features[:2]) == [["a", "b"], ["c"]]
        and len(rule_features) <= 4
    )
    predictions = (
        spark.createDataFrame(features[4000:])
        .select(model.verdict())
        .toPandas()
        .iloc[:, 0]
    )
    assert (predictions == true_labels[4000:]).mean() >= 0.99


def test_first_matching_rule_applies_and_null_uses_default(spark):
    model = DecisionList([(Condition("x", True, 5),), (Condition("x", True, 1),)], True)
    df = spark.createDataFrame([(9,), (5,), (1,), (None,)], "x int")
    assert to_multiset(df, model.reason(), model.verdict()) == {
        ("x > 5", False): 1,
        ("x > 1", False): 1,
        ("default", True): 2,
    }


def test_inseparable_examples_produce_no_rules():
    labels = np.array([True, False] * 10)
    assert learn_decision_list({"x": np.ones(20)}, labels) == DecisionList([], True)
