"""Compact windows: one record for all subsequences of a text that share a min-hash.

In the Cartesian tree over a text's token hashes, a node at ``centre`` spans the widest range in
which that token has the minimum hash. Every subsequence in the range that contains the centre has
the node's hash as its min-hash. A text of ``n`` tokens has only about ``2n / t`` nodes that span
``t`` tokens or more (Peng, Wang and Deng, 2023).
"""

from typing import NamedTuple

import numpy as np

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_HASH_MULTIPLIER = 0x9E3779B1


class CompactWindows(NamedTuple):
    """Tree nodes as token positions: each ``centre`` has the minimum hash in ``[left, end)``."""

    lefts: np.ndarray
    centres: np.ndarray
    ends: np.ndarray


def build_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, min_tokens: int
) -> CompactWindows:
    """Return the nodes spanning at least ``min_tokens`` for the texts delimited by ``offsets``.

    All trees are built together top-down, one level per iteration. A token's position is packed
    into the low bits of its hash, so a range minimum also encodes its position. Positions are
    scrambled first; otherwise a text that repeats one token would produce a tree of linear depth.
    """
    positions = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
    scrambled = (
        positions.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER) & _LOW_32_BITS_MASK
    )
    keys = np.append(hashes & ~_LOW_32_BITS_MASK | scrambled, np.uint64(0))
    mod_inverse = np.uint64(pow(_HASH_MULTIPLIER, -1, 2**32))

    levels = [np.empty((0, 3), np.int64)]
    text_starts = offsets[:-1]
    ranges = np.column_stack([offsets[:-1], offsets[1:]])
    while (has_min_tokens := ranges[:, 1] - ranges[:, 0] >= min_tokens).any():
        text_starts = text_starts[has_min_tokens]
        ranges = ranges[has_min_tokens]
        min_keys = np.minimum.reduceat(keys[: ranges[-1, 1] + 1], ranges.ravel())[::2]
        centres = text_starts + (min_keys * mod_inverse & _LOW_32_BITS_MASK).astype(
            np.int64
        )
        lefts, ends = ranges.T
        levels.append(np.column_stack([lefts, centres, ends]))
        text_starts = np.repeat(text_starts, 2)
        ranges = np.column_stack([lefts, centres, centres + 1, ends]).reshape(-1, 2)
    return CompactWindows(*np.concatenate(levels).T)
