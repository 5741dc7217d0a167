"""Compute exact intersection sizes between two bounded blocks of shingle sets within a task."""

import numpy as np

from pricelake.llm.words import Runs, enumerate_groups

_MAX_MATRIX_CELLS = 4_000_000
_PAIRS_LISTED = 8


def intersection_sizes(
    shingles: Runs, left_mask: np.ndarray, right_mask: np.ndarray
) -> np.ndarray:
    """Count the shared shingles for every pair of a left set and a right set.

    The masks select the sets on each side and may overlap; a set's count against itself is
    undefined. Shingles shared by few pairs increment those pairs' counts directly. More frequent
    shingles are counted by multiplying binary incidence matrices.
    """
    order = np.argsort(shingles.hashes)
    set_ids, hashes = shingles.owners[order], shingles.hashes[order]
    is_first = np.append(True, hashes[1:] != hashes[:-1])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids, columns = set_ids[is_shared], np.cumsum(is_first[is_shared]) - 1

    n_shared = int(is_first[is_shared].sum())
    (rows_a, columns_a), (rows_b, columns_b) = (
        ((np.cumsum(mask) - 1)[set_ids[mask[set_ids]]], columns[mask[set_ids]])
        for mask in (left_mask, right_mask)
    )
    counts_a, counts_b = (
        np.bincount(cols, minlength=n_shared) for cols in (columns_a, columns_b)
    )
    is_frequent = counts_a * counts_b > _PAIRS_LISTED
    sizes = np.zeros((left_mask.sum(), right_mask.sum()), np.int64)

    entries_a, entries_b = enumerate_groups(
        np.where(is_frequent, 0, counts_b)[columns_a]
    )
    entries_b += (np.cumsum(counts_b) - counts_b)[columns_a[entries_a]]
    np.add.at(sizes, (rows_a[entries_a], rows_b[entries_b]), 1)

    column_map = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
    columns_a, columns_b = column_map[columns_a], column_map[columns_b]
    step = _MAX_MATRIX_CELLS // max(*sizes.shape, 1)
    for start in range(0, is_frequent.sum(), step):
        column_range = range(start, min(start + step, is_frequent.sum()))
        a = _incidence_matrix(rows_a, columns_a, len(sizes), column_range)
        b = _incidence_matrix(rows_b, columns_b, sizes.shape[1], column_range)
        sizes += (a @ b.T).astype(np.int64)
    return sizes


def _incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, column_range: range
) -> np.ndarray:
    in_range = (columns >= column_range.start) & (columns < column_range.stop)
    matrix = np.zeros((n_rows, len(column_range)), np.float32)
    matrix[rows[in_range], columns[in_range] - column_range.start] = 1
    return matrix
