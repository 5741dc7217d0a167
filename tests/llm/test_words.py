"""Test vectorized tokenization and n-gram hashing against pure Python, using synthetic texts."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelake.llm.words import TokenizedTexts, slice_text_batches
from tests.llm.corpora import EDGE_CASE_TEXTS, make_ngrams, split_words

TEXTS = st.lists(
    st.none() | st.text("aAé\x00 \n\t", max_size=60), min_size=1, max_size=6
)


def assert_hashes_match_values(hashes, values):
    """Assert that two hashes are equal if and only if their values are equal."""
    assert len(hashes) == len(values)
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@settings(database=None, deadline=None)
@given(TEXTS, st.booleans(), st.integers(1, 4))
def test_hashes_are_equal_iff_ngrams_are_equal(texts, lower, ngram_size):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), lower)
    expected = [make_ngrams(split_words(text, lower), ngram_size) for text in texts]
    ngrams = tokenized.runs(ngram_size)
    assert tokenized.per_text(ngrams.owners).tolist() == list(map(len, expected))
    assert_hashes_match_values(
        ngrams.hashes.tolist(),
        [ngram for text_ngrams in expected for ngram in text_ngrams],
    )


def test_long_words_are_hashed_without_truncation():
    words = ["x" * n + suffix for n in range(40) for suffix in ("", "y", "yx", "\x00")][
        1:
    ]
    assert_hashes_match_values(
        TokenizedTexts(pa.array([" ".join(words * 2)])).hashes.tolist(), words * 2
    )


def test_batch_slicing_preserves_rows_and_order():
    batch = pa.record_batch({"text": EDGE_CASE_TEXTS * 3})
    slices = list(slice_text_batches([batch, batch.slice(0, 0)], limit=5000))
    assert len(slices) > 3 and np.all([len(part) for part in slices])
    assert pa.concat_batches(slices) == batch
