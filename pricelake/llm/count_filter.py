"""A log-frequency Bloom filter that stores counts in a few bits per key (Talbot and Osborne, 2007).

A count is quantised to a level, 1 + floor(log2(count)), and stored in unary: the filter holds the
pairs (key, 1) to (key, level). A lookup probes successive levels until one is absent, so levels are
never underestimated, and each level of overestimation requires another false positive. Most n-grams
are rare, so the filter averages little more than one entry per key.

All bits of an entry lie in one 64-bit word, so a probe is a single memory access.
"""

import numpy as np

from pricelake.llm.words import mix64

_MAX_LEVEL = 63

# An entry's six bits come from two masks of three pseudorandom bits each, looked up by its hash.
_TRIPLE_BITS = 12
_TRIPLE_MASK = np.uint64(2**_TRIPLE_BITS - 1)
_TRIPLES = np.bitwise_or.reduce(
    np.uint64(1)
    << mix64(np.arange(3 * 2**_TRIPLE_BITS, dtype="u8")).reshape(3, -1) % np.uint64(64)
)

# Estimated count for each level: the geometric mean of its minimum and maximum counts.
_LEVEL_COUNTS = np.sqrt(
    [2.0 ** (level - 1) * (2.0**level - 1) for level in range(_MAX_LEVEL + 1)]
)


def build_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a filter as 64-bit words. At 14 bits per entry, the false positive rate is ~0.6%."""
    n_entries = int(np.frexp(counts)[1].sum())
    words = np.zeros(n_entries * bits_per_entry // 64 + 1, np.uint64)
    level = 0
    while len(keys):
        level += 1
        np.bitwise_or.at(
            words, *_hash_to_word_and_mask(keys, level, np.uint64(len(words)))
        )
        has_next_level = counts >> level > 0
        keys = keys[has_next_level]
        counts = counts[has_next_level]
    return words


def probe_counts(
    words: np.ndarray, keys: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Estimate each key's count, returning 0 for keys that are not found.

    The filter for key ``i`` consists of ``sizes[i]`` words starting at ``offsets[i]``.
    """
    levels = np.zeros(len(keys), np.int64)
    active_indices = np.arange(len(keys))
    sizes = sizes.astype(np.uint64)
    for level in range(1, _MAX_LEVEL + 1):
        word_indices, masks = _hash_to_word_and_mask(keys, level, sizes)
        hits = np.flatnonzero(words[offsets + word_indices] & masks == masks)
        if not len(hits):
            break
        active_indices = active_indices[hits]
        keys = keys[hits]
        offsets = offsets[hits]
        sizes = sizes[hits]
        levels[active_indices] = level
    return _LEVEL_COUNTS[levels]


def _hash_to_word_and_mask(
    keys: np.ndarray, level: int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each key at ``level``."""
    hashes = mix64(keys, level)
    masks = _TRIPLES[(hashes & _TRIPLE_MASK).view(np.int64)]
    masks |= _TRIPLES[(hashes >> np.uint64(_TRIPLE_BITS) & _TRIPLE_MASK).view(np.int64)]
    word_indices = (hashes >> np.uint64(32)) * sizes >> np.uint64(32)
    return word_indices.view(np.int64), masks
