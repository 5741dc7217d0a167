"""Test near-duplicate grouping against an all-pairs comparison. Generated texts are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pricelake.llm import near_duplicates, queries
from pricelake.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from pricelake.llm.set_overlap import intersection_sizes
from pricelake.llm.sketches import sketch_sets
from pricelake.llm.words import TokenizedTexts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    run_corpus_sql,
    replace_words,
    make_ngrams,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, to_multiset


def make_shingles(text, shingle_size):
    words = split_words(text, lower=True)
    return set(make_ngrams(words, min(shingle_size, len(words)))) if words else set()


def brute_force_clusters(docs_df, settings):
    shingles = {
        row.doc_id: make_shingles(row.text, settings.shingle_words)
        for row in docs_df.collect()
    }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2):
        if 100 * len(shingles[a] & shingles[b]) >= settings.percent * len(
            shingles[a] | shingles[b]
        ):
            merged_group = groups[a] | groups[b]
            groups |= dict.fromkeys(merged_group, merged_group)
    return Counter(
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingles
    )


def test_groups_match_reference_sql(spark, corpus_dir):
    columns, expected = run_corpus_sql(corpus_dir, queries.SHINGLE_COMPONENTS_SQL)
    groups_df = queries.near_duplicates(spark, corpus_dir)
    assert groups_df.columns == columns
    assert_same_rows(groups_df.collect(), expected)


@pytest.mark.parametrize("block_nodes", [500, 6], ids=["one block", "many blocks"])
def test_groups_match_brute_force_near_similarity_threshold(spark, block_nodes):
    rng = random.Random(1)
    base_words = generate_words(1, 150)
    shared_passage = generate_words(2, 90)
    texts = [
        replace_words(base_words, rng.sample(range(150), rng.randint(0, 6)), f"v{n}x")
        for n in range(90)
    ]
    texts += [generate_words(3, 400)[start : start + 100] for start in range(0, 300, 7)]
    texts += [
        shared_passage + generate_words(100 + n, rng.randint(3, 30)) for n in range(60)
    ]
    texts += [
        generate_words(4, 22),
        generate_words(4, 19),
        generate_words(5, 21),
        generate_words(5, 18),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += ["ONE two", "one two three", "É", "é"]
    rng.shuffle(texts)
    docs_df = make_documents_df(spark, [(n - 50, text) for n, text in enumerate(texts)])
    settings = SimilaritySettings(shingle_words=3, percent=85, block_nodes=block_nodes)
    groups_df = find_near_duplicate_groups(add_conflicting_columns(docs_df), settings)
    assert to_multiset(groups_df) == brute_force_clusters(docs_df, settings)


def test_scales_linearly_with_large_group_and_shared_passage(spark, monkeypatch):
    tile_sizes = []
    original_links = near_duplicates._links

    def record_tile_sizes(tiles_df, *args):
        tile_sizes.extend(to_multiset(tiles_df, "crowd", "tile").values())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", record_tile_sizes)
    base_words = generate_words(1, 200)
    shared_passage = generate_words(2, 80)
    texts = [replace_words(base_words, {n % 200}, f"v{n}x") for n in range(1500)]
    texts += [shared_passage + generate_words(100 + n, 30) for n in range(1500)]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), SimilaritySettings(block_nodes=50)
    )
    assert groups_df.filter("kept").count() == 1501
    assert max(tile_sizes) < 200 and sum(tile_sizes) < 25 * len(texts)


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_words(1, 100)
    other_text = generate_words(2, 100)
    rows = [
        (5, text),
        (5, text),
        (5, replace_words(text, {0})),
        (7, text),
        (None, text),
        (7, other_text),
    ]
    rows += [
        (None, generate_words(3, 50)),
        (None, generate_words(3, 50)),
        (8, None),
        (9, ""),
        (10, ""),
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df, "doc_id") == {
        (doc_id,): 1 for doc_id in (5, 7, None, 8, 9, 10)
    }


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [2, 20, 2000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    n_bins, n_trials = 64, 200
    hash_pools = np.random.default_rng(size).integers(
        2**64, size=(n_trials, 3 * size // 2), dtype="u8"
    )
    hashes = np.stack([hash_pools[:, :size], hash_pools[:, -size:]], axis=1).ravel()
    sketches = sketch_sets(
        np.repeat(np.arange(2 * n_trials), size), hashes, 2 * n_trials, n_bins
    )
    jaccard_estimates = (sketches[::2] == sketches[1::2]).mean(1)
    assert sketches.max() < np.iinfo(np.uint64).max
    assert jaccard_estimates.mean() == pytest.approx(1 / 3, abs=0.015)
    assert jaccard_estimates.std() < 1.15 * np.sqrt(2 / 9 / n_bins)


def test_intersections_are_exact_for_rare_and_common_shingles():
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices("abcdefgh", [9, 9, 5, 1, 1, 1, 1, 1], k=60))
        for _ in range(30)
    ]
    left_mask = np.arange(30) % 3 == 0
    right_mask = np.arange(30) % 3 > 0
    shingles = np.array([make_shingles(text, 3) for text in texts])
    actual = intersection_sizes(
        TokenizedTexts(pa.array(texts)).shingle_sets(3), left_mask, right_mask
    )
    assert actual.tolist() == [
        [len(a & b) for b in shingles[right_mask]] for a in shingles[left_mask]
    ]
