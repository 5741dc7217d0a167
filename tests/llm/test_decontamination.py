"""Test spaced-seed overlap detection against a brute-force search. Generated texts are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import inline

from pricelake.llm import queries
from pricelake.llm.decontamination import SpacedSeeds, drop_contaminated, with_overlaps
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    replace_words,
    fetch_rows,
    add_conflicting_columns,
)
from tests.support import to_multiset

pytestmark = pytest.mark.usefixtures("without_python_tasks")


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).selectExpr("doc_id AS item_id", "text")


def brute_force_overlaps(docs, items):
    """Check every alignment with a matching trigram, since any overlap must contain one."""

    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    trigram_index = defaultdict(list)
    overlaps = Counter()
    for item_id, text in items:
        item = tuple(tokenize(text))
        for n in range(len(item) if len(item) >= 8 else 0):
            trigram_index[item[n : n + 3]].append((item_id, item, n))
    for doc_id, text in docs:
        doc = tuple(tokenize(text))
        candidates = {
            (*posting[:2], n - posting[2])
            for n in range(len(doc))
            for posting in trigram_index.get(doc[n : n + 3], ())
        }
        for item_id, item, offset in candidates:
            window_size, min_matches = (
                (13, 11) if len(item) >= 13 else (len(item), len(item))
            )
            matches = [
                0 <= n + offset < len(doc) and doc[n + offset] == token
                for n, token in enumerate(item)
            ]
            valid_starts = range(
                max(0, -offset), min(len(item), len(doc) - offset) - window_size + 1
            )
            if match_starts := [
                n
                for n in valid_starts
                if sum(matches[n : n + window_size]) >= min_matches
            ]:
                span = matches[match_starts[0] : match_starts[-1] + window_size]
                overlaps[
                    doc_id,
                    item_id,
                    match_starts[0] + offset,
                    match_starts[0],
                    len(span),
                    sum(span),
                ] += 1
    return overlaps


def test_corpus_overlaps_match_brute_force(spark, corpus_dir):
    docs = fetch_rows(corpus_dir, "SELECT doc_id, text FROM documents")
    expected = brute_force_overlaps(docs, fetch_rows(corpus_dir, "FROM benchmark"))
    assert (
        expected
        and to_multiset(queries.benchmark_overlaps(spark, corpus_dir)) == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [10**7, 0], ids=["broadcast", "shuffled"])
def test_tolerates_two_substitutions_but_not_three(spark, broadcast_bytes):
    rng = random.Random(4)
    item = generate_words(0, 13)
    edits = [
        *combinations(range(13), 2),
        *rng.sample(list(combinations(range(13), 3)), 40),
    ]
    texts = [
        generate_words(n + 1, n % 3)
        + replace_words(item, positions)
        + ["end"] * (n % 2)
        for n, positions in enumerate(edits)
    ]
    texts += [rng.choices("ab", k=40) for _ in range(30)]
    benchmark_df = make_benchmark_df(
        spark, [item, *(rng.choices("ab", k=length) for length in (7, 8, 12, 30))]
    )
    docs_df = make_documents_df(spark, texts).select("doc_id", "text")

    overlaps_df = with_overlaps(docs_df, benchmark_df, broadcast_bytes=broadcast_bytes)
    actual = to_multiset(overlaps_df.select("doc_id", inline("overlaps")))
    assert actual == brute_force_overlaps(docs_df.collect(), benchmark_df.collect())
    assert {row[0] for row in actual if row[1] == 0} == set(range(78))


def test_drops_only_contaminated_rows_from_edge_case_input(spark):
    item = generate_words(1, 20)
    reformatted_item = ",\n".join(item).upper()
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, reformatted_item),
        (20, "clean"),
        (None, item),
        (None, "clean"),
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows * 2))
    benchmark_df = make_benchmark_df(
        spark, [(None, item), (None, item), (1, None), (2, ""), (3, "one")]
    )
    clean_df = drop_contaminated(docs_df, add_conflicting_columns(benchmark_df))
    assert clean_df.dtypes == docs_df.dtypes
    dropped_rows = to_multiset(docs_df, "doc_id", "text") - to_multiset(
        clean_df, "doc_id", "text"
    )
    assert dropped_rows == {(20, reformatted_item): 2, (None, " ".join(item)): 2}
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()
    assert drop_contaminated(docs_df.limit(0), benchmark_df).isEmpty()


def test_repeated_phrase_shared_by_many_items_stays_within_broadcast_limit(spark):
    phrase = generate_words(0, 8)
    items = [phrase + generate_words(n, 40) for n in range(1, 21)]
    text = [
        word for n in range(100) for word in phrase + generate_words(100 + n, 5)
    ] + items[3]
    docs_df = make_documents_df(spark, [text]).select("doc_id", "text")
    benchmark_df = make_benchmark_df(spark, items)

    overlaps_df = with_overlaps(docs_df, benchmark_df, broadcast_bytes=100_000)
    assert (
        "strategy=broadcast" in overlaps_df._jdf.queryExecution().analyzed().toString()
    )
    actual = to_multiset(overlaps_df.select("doc_id", inline("overlaps")))
    assert actual and actual == brute_force_overlaps(
        docs_df.collect(), benchmark_df.collect()
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("######",))
