"""Test count filter estimates and n-gram scores against exact counts. Generated texts are synthetic."""

import pickle
import random
from collections import Counter
from math import log10, sqrt
from unittest import mock
from zlib import crc32

import numpy as np
import pytest

from pricelake.llm import queries
from pricelake.llm.count_filter import build_filter, probe_counts
from pricelake.llm.language_model import NgramSettings, score_texts, train_ngram_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    fetch_rows,
    make_ngrams,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def padded(text):
    return [None, *split_words(text, lower=True), None]


def quantised(count):
    level = int(count).bit_length()
    return sqrt(2 ** (level - 1) * (2**level - 1))


class ReferenceModel:
    """Reference language model that uses exact n-gram counts instead of a count filter."""

    def __init__(self, texts, settings):
        self.settings, self.counts = settings, Counter()
        for tokens in map(padded, texts):
            self.counts.update(make_ngrams(tokens[1:], 1))
        self.tokens = self.counts.total()
        self.mass = self.tokens + 0.5 * (len(self.counts) + 1)
        for n in range(2, settings.order + 1):
            self.counts.update(
                ngram for text in texts for ngram in make_ngrams(padded(text), n)
            )

    def base(self, text):
        counts = [self.counts[(token,)] for token in padded(text)[1:]]
        score = sum(log10((count + 0.5) / self.mass) for count in counts)
        return len(counts), sum(map(bool, counts)), score

    def chance(self, ngram):
        count = quantised(self.counts[ngram])
        if len(ngram) == 1:
            return (count + 0.5) / self.mass
        context_count = quantised(self.counts[ngram[:-1]])
        weight = self.settings.trust / (context_count + self.settings.half_trust_count)
        return weight * count + (1 - weight * context_count) * self.chance(ngram[1:])

    def score(self, text):
        tokens = tuple(padded(text))
        order = self.settings.order
        ngrams = (
            tokens[max(0, end - order) : end] for end in range(2, len(tokens) + 1)
        )
        return sum(log10(min(1, self.chance(ngram))) for ngram in ngrams)


def test_count_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(1)
    keys, absent_keys = rng.integers(2**64, size=(2, 100_000), dtype="u8")
    counts = rng.zipf(1.8, len(keys))
    filter_words = build_filter(keys, counts, NgramSettings().bits_per_entry)
    filter_bounds = np.zeros(len(keys), int), np.full(len(keys), len(filter_words))
    estimates = probe_counts(filter_words, keys, *filter_bounds)
    expected = np.array(list(map(quantised, counts)))
    assert np.all(estimates >= expected) and np.mean(estimates > expected) < 0.01
    assert np.mean(probe_counts(filter_words, absent_keys, *filter_bounds) > 0) < 0.01
    assert filter_words.nbytes < 4 * len(keys)


def test_corpus_base_scores_are_exact_and_model_beats_baseline_on_held_out_texts(
    spark, corpus_dir
):
    texts = dict(fetch_rows(corpus_dir, "SELECT doc_id, text FROM documents"))
    held_out = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 5 == 1}
    reference = ReferenceModel(
        [texts[doc_id] for doc_id in texts if doc_id not in held_out],
        NgramSettings(order=1),
    )
    rows = queries.language_model_scores(spark, corpus_dir).collect()
    expected = [
        (doc_id, doc_id in held_out, reference.tokens, *reference.base(text))
        for doc_id, text in texts.items()
    ]
    actual = [
        (*row[:2], row.train_tokens, row.n_tokens, row.n_known, row.base_score)
        for row in rows
    ]
    assert_same_rows(actual, expected)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_broadcast_and_shuffle_scores_match_reference_model(spark):
    # Oversize the filters to avoid false positives, so the scores can be compared exactly.
    settings = NgramSettings(order=3, block_text_bytes=9000, bits_per_entry=1000)
    rng = random.Random(2)

    def make_sequential_text(length):
        start = rng.randrange(30)
        return " ".join(f"n{(start + n) % 30}" for n in range(length))

    training_texts = [make_sequential_text(80) for _ in range(150)] + EDGE_CASE_TEXTS[
        :-1
    ]
    ordered_text = make_sequential_text(100)
    shuffled_text = " ".join(rng.sample(ordered_text.split(), 100))
    rows = [
        *enumerate([ordered_text, shuffled_text, *EDGE_CASE_TEXTS]),
        (None, ordered_text),
        (0, ordered_text),
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))

    model = train_ngram_model(make_documents_df(spark, training_texts), settings)
    reference = ReferenceModel(training_texts, settings)
    scores = score_texts(docs_df, model).collect()
    assert model.n_blocks > 5
    assert_same_rows(score_texts(docs_df, model, broadcast_bytes=0).collect(), scores)
    assert_same_rows(
        scores,
        [
            (doc_id, *reference.base(text), reference.score(text))
            for doc_id, text in rows
        ],
    )
    scores_by_id = {row.doc_id: row.score for row in scores}
    assert scores_by_id[0] > scores_by_id[1] + 100


def test_broadcast_does_not_require_pricelake_on_workers(spark):
    docs_df = make_documents_df(spark, ["a b"])
    sc = spark.sparkContext
    with mock.patch.object(sc, "broadcast", wraps=sc.broadcast) as broadcast_spy:
        score_texts(docs_df, train_ngram_model(docs_df))
    assert b"pricelake" not in pickle.dumps(broadcast_spy.call_args.args)


@pytest.mark.parametrize("broadcast_bytes", [10**6, -1], ids=["broadcast", "shuffled"])
def test_empty_corpus_produces_empty_model(spark, broadcast_bytes):
    model = train_ngram_model(make_documents_df(spark, []))
    scores_df = score_texts(make_documents_df(spark, ["a b"]), model, broadcast_bytes)
    assert scores_df.collect() == [(0, 3, 0, 0, 0)]
    assert score_texts(make_documents_df(spark, []), model, broadcast_bytes).isEmpty()
