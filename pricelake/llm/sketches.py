"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding of shingle sets.

A sketch has ``t`` bins. In each of up to ``2t`` rounds, every shingle is assigned to one bin, and
each bin keeps the minimum value from the first round that populates it. The first ``t`` rounds
assign bins by hash. Round ``t + i`` assigns all shingles to bin ``i``, which guarantees that every
bin is filled. Processing of a set stops once its sketch is full, which takes one round for a long
text.

Two sketches match in a bin with probability equal to the sets' Jaccard similarity, and the number
of matching bins satisfies the same Chernoff bounds as ``t`` independent MinHash values.
"""

from math import ceil, log

import numpy as np

from pricelake.llm.words import mix64

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 48


def sketch_sets(
    set_ids: np.ndarray, hashes: np.ndarray, n_sets: int, n_bins: int
) -> np.ndarray:
    """Return an ``(n_sets, n_bins)`` sketch matrix, given each element's set ID and hash."""
    sketches = np.full((n_sets, n_bins), _EMPTY_BIN)
    for round_index in range(2 * n_bins):
        if not len(set_ids):
            break
        round_hashes = mix64(hashes, round_index)
        bins = (
            (round_hashes % np.uint64(n_bins)).astype(np.int64)
            if round_index < n_bins
            else round_index - n_bins
        )
        values = np.uint64(round_index << _VALUE_BITS) | round_hashes >> np.uint64(
            64 - _VALUE_BITS
        )
        np.minimum.at(sketches.reshape(-1), set_ids * n_bins + bins, values)
        active_sets = set_ids[np.diff(set_ids, prepend=-1) != 0]
        has_empty_bins = np.zeros(n_sets, bool)
        has_empty_bins[active_sets] = sketches[active_sets].max(1) == _EMPTY_BIN
        needs_rehash = has_empty_bins[set_ids]
        set_ids = set_ids[needs_rehash]
        hashes = hashes[needs_rehash]
    return sketches


def band_hashes(sketches: np.ndarray, bins_per_band: int) -> np.ndarray:
    """Hash each band of ``bins_per_band`` bins to an LSH bucket. Bands do not share buckets."""
    bands = sketches.reshape(len(sketches), -1, bins_per_band)
    buckets = np.arange(bands.shape[1], dtype=np.uint64)
    for bin_index in range(bins_per_band):
        buckets = mix64(buckets) ^ bands[:, :, bin_index]
    return mix64(buckets)


def bands_needed(
    similarity: float, bins_per_band: int, false_negative_rate: float
) -> int:
    """Return the number of bands needed to stay within ``false_negative_rate`` at ``similarity``."""
    collision_prob = similarity**bins_per_band
    return (
        1
        if collision_prob >= 1
        else ceil(log(false_negative_rate) / log(1 - collision_prob))
    )
