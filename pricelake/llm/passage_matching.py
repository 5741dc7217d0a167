"""Verify, inside a task, which windows of an excerpt repeat a window of another excerpt."""

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from pricelake.llm.words import Runs, TokenizedTexts

_SORT_BATCH_SIZE = 10_000


class Windows:
    """The windows of ``width`` words in some texts, with their byte ranges in those texts."""

    def __init__(self, texts: pa.Array, width: int):
        self.width = width
        self.words = TokenizedTexts(texts, lower=True)
        self.runs = self.words.runs(width)
        self._origins = self.words.text_starts[self.runs.owners]
        self.start_bytes = self.words.starts[self.runs.firsts] - self._origins
        self.end_bytes = self.words.ends[self.runs.firsts + width - 1] - self._origins

    def times_within(self, ranges: pa.ListArray) -> np.ndarray:
        """Count for each window how many of its text's byte ranges contain it."""
        owners = np.repeat(
            np.arange(len(ranges)), ranges.value_lengths().fill_null(0).to_numpy()
        )
        origins = self.words.text_starts[owners]
        starts, ends = (
            field.to_numpy() + origins for field in ranges.flatten().flatten()
        )
        firsts = np.searchsorted(self.start_bytes + self._origins, starts)
        beyond = np.searchsorted(self.end_bytes + self._origins, ends, side="right")
        changes = np.zeros(len(self._origins) + 1, np.int64)
        np.add.at(changes, firsts, 1)
        np.add.at(changes, np.maximum(firsts, beyond), -1)
        return np.cumsum(changes)[:-1]


def find_matching_spans(
    own: Windows, other: Windows, shingle_words: int, threshold: float
) -> dict[str, np.ndarray]:
    """Return the stretches of text ``i`` in ``own`` that repeat text ``i`` in ``other``.

    A stretch is a run of consecutive windows that all occur ``verbatim``, or that all reach the
    threshold without. Its ``similarity`` is the lowest among them.
    """
    partners = find_first_positions(own.runs, other.runs)
    verbatim = partners >= 0
    similarities = verbatim.astype(np.float64)
    _fill_approximate_matches(
        own, other, shingle_words, threshold, partners, similarities
    )

    found = np.flatnonzero(similarities >= threshold)
    owners = own.runs.owners[found]
    partners = partners[found]
    kinds = 2 * owners + verbatim[found]
    begins = np.flatnonzero(
        (np.diff(kinds, prepend=-1) != 0) | (np.diff(found, prepend=0) > 1)
    )
    return {
        "owner": owners[begins],
        "start_byte": own.start_bytes[found[begins]],
        "end_byte": np.maximum.reduceat(own.end_bytes[found], begins),
        "source_start": np.minimum.reduceat(other.start_bytes[partners], begins),
        "source_end": np.maximum.reduceat(other.end_bytes[partners], begins),
        "similarity": np.minimum.reduceat(similarities[found], begins),
        "verbatim": verbatim[found[begins]],
    }


def _fill_approximate_matches(
    own: Windows,
    other: Windows,
    shingle_words: int,
    threshold: float,
    partners: np.ndarray,
    similarities: np.ndarray,
) -> None:
    """Fill in a partner and its Jaccard similarity for the unmatched windows that might have one.

    Such a window has enough shingles that occur in the other text. Its first and its last such
    shingle each suggest an alignment, and the better one counts.
    """
    tokens = own.width - shingle_words + 1
    shingles = own.words.runs(shingle_words)
    others = other.words.runs(shingle_words)
    places = find_first_positions(shingles, others)
    common = np.flatnonzero(places >= 0)
    bounds = np.searchsorted(other.runs.owners, np.arange(len(other.words) + 1))

    windows = np.flatnonzero((partners < 0) & (np.diff(bounds)[own.runs.owners] > 0))
    offsets = np.searchsorted(shingles.firsts, own.runs.firsts[windows])
    first, beyond = np.searchsorted(common, [offsets, offsets + tokens])
    hopeful = np.flatnonzero(beyond - first >= threshold * tokens)

    for start in range(0, len(hopeful), _SORT_BATCH_SIZE):
        some = hopeful[start : start + _SORT_BATCH_SIZE]
        chosen = windows[some]
        owners = own.runs.owners[chosen]
        sets = sliding_window_view(shingles.hashes, tokens)[offsets[some]]
        for guides in (common[first[some]], common[beyond[some] - 1]):
            word = others.firsts[places[guides]] - (guides - offsets[some])
            aligned = bounds[owners] + word - other.words.bounds[owners]
            aligned = np.clip(aligned, bounds[owners], bounds[owners + 1] - 1)
            fresh = np.flatnonzero(aligned != partners[chosen])
            other_offsets = np.searchsorted(
                others.firsts, other.runs.firsts[aligned[fresh]]
            )
            rates = _jaccard(
                sets[fresh], sliding_window_view(others.hashes, tokens)[other_offsets]
            )
            better = rates > similarities[chosen[fresh]]
            partners[chosen[fresh[better]]] = aligned[fresh[better]]
            similarities[chosen[fresh[better]]] = rates[better]


def _jaccard(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compare the sets of values in the rows of two matrices."""
    size_a, size_b, union = (
        1 + np.count_nonzero(np.diff(np.sort(rows)), axis=1)
        for rows in (a, b, np.hstack([a, b]))
    )
    return (size_a + size_b - union) / union


def find_first_positions(runs: Runs, others: Runs) -> np.ndarray:
    """Return where each run first occurs among the others of the same owner, or -1."""
    count = len(others.hashes)
    codes, _ = pd.factorize(np.concatenate([others.keys(), runs.keys()]))
    first_places = np.full(len(codes), -1)
    first_places[codes[:count][::-1]] = np.arange(count)[::-1]
    return first_places[codes[count:]]
