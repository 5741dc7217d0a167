"""Tests for exact and near-duplicate passage detection, using synthetic texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pricelake.llm import queries, similar_windows
from pricelake.llm.compact_windows import build_compact_windows
from pricelake.llm.passages import remove_passages, find_repeated_passages
from pricelake.session import stored
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    replace_words,
    fetch_rows,
    make_ngrams,
    add_conflicting_columns,
    split_words,
)
from tests.support import to_multiset


def get_covered_positions(texts, passages):
    """Return the word positions covered by passages in each document."""
    covered = defaultdict(set)
    for row in passages:
        words = enumerate(re.finditer(rb"\S+", texts[row.doc_id].encode()))
        covered[row.doc_id] |= {
            n for n, w in words if row.start_byte <= w.start() < row.end_byte
        }
    return covered


def find_exact_duplicate_positions(texts):
    """Return each document's word positions in 50-word windows seen in an earlier document."""
    first_seen, duplicates = {}, defaultdict(set)
    for doc_id in sorted(texts):
        for n, window in enumerate(
            make_ngrams(split_words(texts[doc_id], lower=True), 50)
        ):
            if first_seen.setdefault(hash(window), doc_id) < doc_id:
                duplicates[doc_id].update(range(n, n + 50))
    return duplicates


def find_near_duplicate_positions(texts):
    """Return each document's word positions in near-duplicate windows (Jaccard >= 0.8).

    Each window is compared with all windows of earlier documents that share enough shingles.
    """
    shingles = {
        n: list(map(hash, make_ngrams(split_words(texts[n], True), 5)))
        for n in sorted(texts)
    }
    inverted_index = defaultdict(set)
    duplicates = defaultdict(set)
    for doc_id, doc_shingles in shingles.items():
        for start in range(len(doc_shingles) - 45):
            window = set(doc_shingles[start : start + 46])
            if inverted_index.keys().isdisjoint(window):
                continue
            overlaps = Counter(
                other for shingle in window for other in inverted_index.get(shingle, ())
            )
            candidates = (
                shingles[other]
                for other, n in overlaps.items()
                if n >= 0.8 * len(window)
            )
            if any(has_similar_window(other, window, start) for other in candidates):
                duplicates[doc_id].update(range(start, start + 50))
        for shingle in doc_shingles:
            inverted_index[shingle].add(doc_id)
    return duplicates


def has_similar_window(shingles, window, start_hint):
    starts = sorted(
        range(len(shingles) - 45), key=lambda start: abs(start - start_hint)
    )
    candidates = (set(shingles[start : start + 46]) for start in starts)
    return any(len(window & other) >= 0.8 * len(window | other) for other in candidates)


def assert_complete_and_sound(texts, passages):
    covered = get_covered_positions(texts, passages)
    assert all(
        positions <= covered[doc_id]
        for doc_id, positions in find_exact_duplicate_positions(texts).items()
    )
    for row in passages:
        passage = texts[row.doc_id].encode()[row.start_byte : row.end_byte].decode()
        shingles, source_shingles = (
            make_ngrams(split_words(text, True), 5)
            for text in (passage, texts[row.source_id])
        )
        assert (
            row.source_id < row.doc_id and len(shingles) >= 46 and row.similarity >= 0.8
        )
        assert np.mean(list(map(set(source_shingles).__contains__, shingles))) >= 0.8


@pytest.mark.parametrize("alphabet", [1, 3, 10**6])
def test_every_long_subsequence_lies_in_exactly_one_compact_window(alphabet):
    hashes = np.random.default_rng(alphabet).integers(alphabet, size=200, dtype="u8")
    hashes <<= np.uint64(40)
    bounds = np.array([0, 0, 4, 120, 200])
    starts, centres, ends = build_compact_windows(hashes, bounds, 10)
    for low, high in zip(bounds, bounds[1:]):
        for start in range(low, high):
            for end in range(start + 10, high + 1):
                (centre,) = centres[
                    (starts <= start)
                    & (start <= centres)
                    & (centres < end)
                    & (end <= ends)
                ]
                assert hashes[centre] == hashes[start:end].min()
    assert len(centres) < 60


def test_finds_all_exact_and_nearly_all_near_duplicates_in_corpus(spark, corpus_dir):
    texts = dict(fetch_rows(corpus_dir, "SELECT doc_id, text FROM documents"))
    passages_df = queries.shared_passages(spark, corpus_dir).withColumnRenamed(
        "source_doc_id", "source_id"
    )
    rows = passages_df.collect()
    copies = [row for row in rows if row.role == "copy"]
    assert_complete_and_sound(texts, copies)
    assert {row.source_id for row in copies} == {
        r.doc_id for r in rows if r.role == "original"
    }

    # Copies only reference earlier documents, so a prefix of the corpus can be checked alone.
    covered = get_covered_positions(texts, [row for row in copies if row.doc_id < 200])
    expected = find_near_duplicate_positions(
        {doc_id: text for doc_id, text in texts.items() if doc_id < 200}
    )
    assert all(positions <= expected[doc_id] for doc_id, positions in covered.items())
    assert sum(map(len, covered.values())) >= 0.99 * sum(map(len, expected.values()))


def test_finds_exact_and_near_duplicates_despite_earlier_fragments(spark):
    rng, texts = random.Random(3), []
    fragmented = [generate_words(n, 50 + n) for n in range(8)]
    edited = [generate_words(50 + n, 160) for n in range(20)]
    for words in fragmented:
        texts += [
            words[:40],
            words[-40:],
            words[10:45] + generate_words(99, 60) + words[:30],
        ]
    texts += [
        *fragmented,
        *fragmented,
        *fragmented,
        *edited,
        generate_words(90, 49),
        generate_words(91, 60) * 3,
    ]
    near_duplicate_ids = range(len(texts), len(texts) + len(edited))
    texts += [
        replace_words(words, {25, 130})[:80] + ["inserted"] + words[80:130]
        for words in edited
    ]
    texts += [generate_words(90, 40)]
    texts = {
        n: " ".join(
            generate_words(1000 + n, rng.randint(20, 90))
            + words
            + generate_words(2000 + n, 60)
        )
        for n, words in enumerate(texts)
    }

    passages = find_repeated_passages(make_documents_df(spark, texts.items())).collect()
    assert_complete_and_sound(texts, passages)
    covered = get_covered_positions(texts, passages)
    assert all(len(covered[doc_id]) >= 120 for doc_id in near_duplicate_ids)
    assert {doc_id for doc_id in covered if covered[doc_id]} == {
        *find_exact_duplicate_positions(texts),
        *near_duplicate_ids,
    }


def test_finds_near_duplicates_despite_earlier_fragments_and_variants(spark):
    texts = []
    for seed in range(6):
        words = generate_words(seed, 60)
        texts += [words[:40], words[-40:], words, replace_words(words, {30})]
    template = generate_words(10, 70)
    texts += [replace_words(template, {22, 45}, f"old{n}-") for n in range(40)]
    texts += [template, replace_words(template, {34})]
    texts = {
        n: " ".join(generate_words(1000 + n, 30) + words + generate_words(2000 + n, 30))
        for n, words in enumerate(texts)
    }

    passages = find_repeated_passages(make_documents_df(spark, texts.items())).collect()
    assert_complete_and_sound(texts, passages)
    expected = find_near_duplicate_positions(texts)
    assert {3, 7, 11, 15, 19, 23, 65} <= set(expected)
    assert get_covered_positions(texts, passages) == expected


def test_finds_matches_when_many_documents_share_lines(spark):
    rng = random.Random(5)
    lines = [generate_words(n, 9 + n) for n in range(4)]
    texts = {n: " ".join(sum(rng.choices(lines, k=6), [])) for n in range(200)}
    passages = find_repeated_passages(make_documents_df(spark, texts.items())).collect()
    assert get_covered_positions(texts, passages) == find_near_duplicate_positions(
        texts
    )


def test_shingle_lookups_are_deduplicated_across_windows_of_a_piece(spark, monkeypatch):
    stored_dfs = []

    def stored_spy(df):
        stored_dfs.append(stored(df))
        return stored_dfs[-1]

    monkeypatch.setattr(similar_windows, "stored", stored_spy)
    rng = random.Random(5)
    lines = [generate_words(n, 9 + n) for n in range(4)]
    texts = {n: " ".join(sum(rng.choices(lines, k=6), [])) for n in range(30)}
    passages = find_repeated_passages(make_documents_df(spark, texts.items())).collect()
    assert get_covered_positions(texts, passages) == find_near_duplicate_positions(
        texts
    )
    pending_df = next(
        df for df in stored_dfs if {"windows", "length"} <= set(df.columns)
    )
    assert set(to_multiset(pending_df, "piece", "shingle", "size").values()) == {1}


def test_removes_later_duplicates_and_preserves_edge_case_rows(spark):
    passage = " ".join(["Ünï", *generate_words(1, 60)])
    rows = [
        (1, passage),
        (1, passage),
        (2, passage.upper().replace("Ï", "ï")),
        (None, passage),
    ]
    rows += [
        (3, f"\n{passage}\t"),
        (3, "other text"),
        *enumerate(EDGE_CASE_TEXTS, 10),
        (30, "a " * 500),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    passages = stored(find_repeated_passages(docs))
    assert to_multiset(passages, "doc_id", "source_id") == {
        (2, 1): 1,
        (3, 1): 1,
        (30, 17): 1,
    }

    deduplicated_df = remove_passages(docs, passages)
    assert deduplicated_df.dtypes == docs.dtypes and deduplicated_df.count() == len(
        rows
    )
    changed = to_multiset(deduplicated_df, "doc_id", "text") - to_multiset(
        docs, "doc_id", "text"
    )
    assert changed == {(2, ""): 1, (3, "\n\t"): 1, (30, " "): 1}


def test_empty_input_returns_no_passages(spark):
    assert find_repeated_passages(make_documents_df(spark, [])).isEmpty()
