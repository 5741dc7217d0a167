"""Vectorised tokenization and 64-bit word hashing, using flat arrays within a task.

Words are delimited by ASCII whitespace: space and the control characters from tab to carriage
return. A null text has no words.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 1024 * 1024
_ROW_BYTES = 128

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class Runs(NamedTuple):
    """Runs of consecutive words, as parallel arrays of text index, first word index and hash."""

    owners: np.ndarray
    firsts: np.ndarray
    hashes: np.ndarray

    def keys(self) -> np.ndarray:
        """Return deduplication keys that combine each run's hash and text index."""
        return self.hashes + self.owners.astype(np.uint64) * np.uint64(_GOLDEN_GAMMA)

    def repeated(self, first_too: bool = False) -> np.ndarray:
        """Flag duplicate runs within each text. ``first_too`` also flags first occurrences."""
        keys = pd.Series(self.keys(), copy=False)
        return keys.duplicated(keep=False if first_too else "first").to_numpy()

    def take(self, indexer: np.ndarray) -> "Runs":
        """Select runs by boolean mask or index array."""
        return Runs(self.owners[indexer], self.firsts[indexer], self.hashes[indexer])


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    ``data`` holds the texts' UTF-8 bytes with line feeds around each. Text ``i`` starts at byte
    ``text_starts[i]`` and has ``counts[i]`` words, beginning at word index ``bounds[i]``.
    ``starts`` and ``ends`` hold each word's byte offsets. ``lower`` lower-cases ASCII letters only.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower: bool = False):
        encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        joined = b"\n".join([b"", *encoded_texts, b" " * 8])
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded_texts)])
        self.in_word = (self.data != 32) & (self.data - np.uint8(9) > 4)
        word_boundaries = np.flatnonzero(self.in_word[1:] != self.in_word[:-1])
        self.starts = word_boundaries[::2] + 1
        self.ends = word_boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.hashes = hash_spans(self.data, self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.counts)

    def runs(self, ngram_size: int) -> Runs:
        """Return all word n-grams. Texts with fewer than ``ngram_size`` words yield none."""
        text_indices, offsets = enumerate_groups(
            np.maximum(self.counts - ngram_size + 1, 0)
        )
        starts = self.bounds[text_indices] + offsets
        return Runs(
            text_indices,
            starts,
            hash_sequences(self.hashes, starts, starts + ngram_size),
        )

    def shingle_sets(self, shingle_size: int) -> Runs:
        """Return each text's distinct shingles of ``shingle_size`` words.

        A shorter text yields a single shingle, provided it has at least one word.
        """
        shingle_counts = np.maximum(
            self.counts - shingle_size + 1, np.minimum(self.counts, 1)
        )
        text_indices, offsets = enumerate_groups(shingle_counts)
        starts = self.bounds[text_indices] + offsets
        ends = starts + np.minimum(self.counts, shingle_size)[text_indices]
        shingles = Runs(text_indices, starts, hash_sequences(self.hashes, starts, ends))
        return shingles.take(~shingles.repeated())

    def lines(self) -> Runs:
        """Return the non-blank, LF-delimited lines. Their hashes include whitespace."""
        newlines = np.flatnonzero(self.data == 10)
        words_before = np.searchsorted(self.starts, newlines)
        nonblank = np.flatnonzero(np.diff(words_before))
        starts = words_before[nonblank]
        text_indices = np.searchsorted(self.bounds, starts, side="right") - 1
        return Runs(
            text_indices,
            starts,
            hash_spans(self.data, newlines[nonblank] + 1, newlines[nonblank + 1]),
        )

    def per_text(self, text_indices: np.ndarray) -> np.ndarray:
        """Count the occurrences of each text in ``text_indices``."""
        return np.bincount(text_indices, minlength=len(self))

    def byte_counts(self) -> np.ndarray:
        """Return a 256-bin byte histogram for each text, one per row."""
        spans = zip(self.text_starts, self.text_starts[1:] - 1)
        return np.array(
            [np.bincount(self.data[start:end], minlength=256) for start, end in spans]
        )


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixer to uint64 values. Each ``seed`` gives a different permutation."""
    mixed = values + np.uint64((seed + 1) * _GOLDEN_GAMMA % 2**64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte chunks. ``data`` must extend at least 7 bytes past each span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(mix64(chunks) + bytes_left.astype(np.uint64))

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    group_indices, chunk_no = enumerate_groups((lengths[long_spans] - 1) // 8)
    spans = long_spans[group_indices]
    offsets = 8 * (chunk_no + 1)
    np.add.at(
        hashes, spans, hash_chunks(starts[spans] + offsets, lengths[spans] - offsets)
    )
    return hashes


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial rolling hash of each ``hashes[start:end]``, in O(1) per sequence."""
    powers = np.full(len(hashes), _GOLDEN_GAMMA, np.uint64).cumprod()
    inverse_powers = np.full(
        len(hashes), pow(_GOLDEN_GAMMA, -1, 2**64), np.uint64
    ).cumprod()
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and offset within its group."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    limit: int = SLICE_BYTES,
    columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``limit`` bytes in ``columns``.

    This bounds a task's array sizes by the limit or the longest text. Texts are never split.
    """
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        )
        slice_no = np.cumsum(sizes + _ROW_BYTES, dtype=np.int64) // limit
        for start, length in zip(
            *np.unique(slice_no, return_index=True, return_counts=True)[1:]
        ):
            yield batch.slice(start, length)
