"""Exact similarity search that matches open (unmatched) windows to windows of earlier documents.

Texts arrive in chunks with a bounded number of windows, identified by the ``piece`` column.

1. Prefix filtering: a match must contain one of the open window's rarest shingles, its *probes*.
   Shingles absent from all earlier documents rank as the rarest, so most windows have no probes.
2. Candidate generation: chunks containing a probe are checked in blocks of increasing size until
   the window matches or no candidates remain. A passage with many near-duplicates is therefore
   resolved in the first few blocks.
3. Verification: for each chunk pair, every query window is compared with every source window.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    pmod,
    size,
    struct,
    when,
)

from pricelake.llm.joins import broadcast_if_small
from pricelake.llm.passage_matching import Windows, find_first_positions
from pricelake.llm.words import TokenizedTexts, slice_text_batches
from pricelake.session import stored

WINDOWS_PER_CHUNK = 256

_INITIAL_BLOCK_SIZE = 8
_BLOCK_GROWTH_FACTOR = 16
_PAIRS_PER_TASK = 20_000
_SLICE_BYTES = 256 * 1024
# Prevents floating-point error from rejecting a pair exactly at the threshold.
_EPSILON = 1e-9


class SimilarityRule(NamedTuple):
    """Windows are similar if the Jaccard similarity of their shingles is at least ``threshold``."""

    window_words: int
    shingle_words: int
    threshold: float


def find_similar_windows(chunks_df: DataFrame, rule: SimilarityRule) -> list[DataFrame]:
    """Return DataFrames whose union contains one match for each open window that has any.

    ``chunks_df`` must be materialized. Each row has a chunk hash (``piece``), ``doc_id``,
    ``row_hash``, ``start_byte``, ``text`` and an ``is_open`` array with one flag per window.
    """
    chunks_df = stored(_with_shared_shingles(chunks_df, rule))
    probes_df = stored(_build_probe_shingles(chunks_df, rule))
    size_limits_df = broadcast_if_small(
        stored(probes_df.groupBy("shingle").agg(F.max("most").alias("most")))
    )
    postings_df = stored(
        _build_shingle_index(chunks_df, rule)
        .join(size_limits_df, "shingle")
        .where("size <= most")
    )

    join_keys = ["shingle", "size"]
    n_postings = count("*").alias("length")
    min_source_id = F.min("source_id").alias("head")
    posting_stats_df = broadcast_if_small(
        stored(postings_df.groupBy(join_keys).agg(n_postings, min_source_id))
    )
    # Group each chunk's query windows so that it probes each posting list only once.
    probes_df = stored(
        probes_df.join(posting_stats_df, "shingle")
        .where("size <= most AND head < doc_id")
        .groupBy("piece", "doc_id", *join_keys, "length")
        .agg(_collect_distinct_windows())
    )
    # Derive ranks from chunk hashes so that no task has to sort a frequent shingle's posting list.
    hash_rank = pmod("source_piece", lit(2**32)) / 2**32 * col("length")
    rank = when(col("source_id") == col("head"), 0).otherwise(hash_rank).alias("turn")
    postings_df = postings_df.join(posting_stats_df, join_keys).select(
        *join_keys, "source_id", "source_piece", rank
    )

    match_dfs = []
    block_start = 0
    block_end = _INITIAL_BLOCK_SIZE
    while not probes_df.isEmpty():
        block_df = stored(
            postings_df.where((col("turn") >= block_start) & (col("turn") < block_end))
        )
        pairs_df = (
            probes_df.join(broadcast_if_small(block_df), join_keys)
            .where("source_id < doc_id")
            .groupBy("piece", "source_piece")
            .agg(_collect_distinct_windows())
        )
        match_dfs.append(
            stored(_find_earliest_matches(stored(pairs_df), chunks_df, rule))
        )
        probes_df = stored(
            _filter_unmatched_probes(
                probes_df.where(col("length") > block_end), match_dfs[-1]
            )
        )
        block_start = block_end
        block_end = block_end * _BLOCK_GROWTH_FACTOR
    return [df.drop("piece", "window") for df in match_dfs]


class _ChunkWindows:
    """Windows over a batch of chunks. Window ``i`` spans ``tokens`` shingles from ``offsets[i]``."""

    def __init__(self, texts: pa.Array, rule: SimilarityRule):
        self.windows = Windows(texts, rule.window_words)
        self.shingles = self.windows.words.runs(rule.shingle_words)
        self.tokens = rule.window_words - rule.shingle_words + 1
        self.offsets = np.searchsorted(self.shingles.firsts, self.windows.runs.firsts)
        self.bounds = np.searchsorted(self.shingles.owners, np.arange(len(texts) + 1))
        self.window_bounds = np.searchsorted(self.offsets, self.bounds)

        codes, _ = pd.factorize(self.shingles.keys())
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) != 0
        # Index of each shingle's first occurrence in the same chunk.
        self.first_places = np.flatnonzero(is_first)[codes]
        duplicates = np.flatnonzero(np.bincount(codes)[codes] > 1)
        duplicates = duplicates[np.argsort(codes[duplicates], kind="stable")]
        pair_starts = np.flatnonzero(np.diff(codes[duplicates]) == 0)
        self._previous = np.full(len(codes), -1)
        self._previous[duplicates[pair_starts + 1]] = duplicates[pair_starts]
        self.sizes = self.distinct(np.ones(len(codes), bool))

    def distinct(self, mask: np.ndarray) -> np.ndarray:
        """Count the distinct shingles selected by ``mask`` in each window."""
        positions = np.flatnonzero(mask)
        length = len(mask) + 1
        starts = np.maximum(self._previous[positions], positions - self.tokens) + 1
        deltas = np.bincount(starts, minlength=length) - np.bincount(
            positions + 1, minlength=length
        )
        return np.cumsum(deltas)[self.offsets]

    def looked_up(self, shared_shingles: pa.ListArray) -> np.ndarray:
        """Look up each shingle's ``weight`` in its chunk's shared list, returning -1 if absent."""
        entries = shared_shingles.flatten()
        chunk_offsets = np.repeat(
            self.bounds[:-1], shared_shingles.value_lengths().to_numpy()
        )
        weights = np.full(len(self.shingles.hashes), -1)
        weights[chunk_offsets + entries.field("place").to_numpy()] = entries.field(
            "weight"
        ).to_numpy()
        return weights[self.first_places]

    def rows(self, values: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Gather per-shingle values into a matrix with one row per selected window."""
        return values[self.offsets[windows, None] + np.arange(self.tokens)]


def _with_shared_shingles(chunks_df: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Add a ``shared`` array listing the shingles that also occur in another document.

    Each entry holds the shingle's first position (``place``) and its ``weight``: the number of
    chunks that contain it, or 0 if none of them is from an earlier document.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = TokenizedTexts(batch["text"], lower=True)
            chunk_indices, starts, hashes = words.shingle_sets(rule.shingle_words)
            positions = (starts - words.bounds[chunk_indices]).astype(np.int32)
            id_columns = {
                name: batch[name].take(chunk_indices) for name in ("piece", "doc_id")
            }
            yield pa.record_batch(
                id_columns | {"shingle": hashes.view(np.int64), "place": positions}
            )

    shingles_df = chunks_df.select("piece", "doc_id", "text").mapInArrow(
        extract_shingles, "piece bigint, doc_id bigint, shingle bigint, place int"
    )
    counts_df = shingles_df.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("doc_id").alias("head"),
        F.max("doc_id").alias("tail"),
    )
    counts_df = broadcast_if_small(stored(counts_df.where("head < tail").drop("tail")))
    weight = (
        when(col("head") < col("doc_id"), col("holders")).otherwise(0).alias("weight")
    )
    shared_shingles = collect_list(struct("place", weight)).alias("shared")
    shared_df = (
        shingles_df.join(counts_df, "shingle").groupBy("piece").agg(shared_shingles)
    )
    return chunks_df.join(shared_df.hint("merge"), "piece")


def _build_probe_shingles(chunks_df: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return each ``shingle`` that could be the rarest one its ``windows`` share with a match.

    All rarer shingles would then be unshared, which gives an upper bound (``most``) on the number
    of distinct shingles in the matching window.
    """

    def extract_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            chunks = _ChunkWindows(batch["text"], rule)
            weights = chunks.looked_up(batch["shared"])
            can_match = (
                chunks.distinct(weights > 0) >= rule.threshold * chunks.sizes - _EPSILON
            )
            is_open = batch["is_open"].flatten().to_numpy(zero_copy_only=False)
            windows = np.flatnonzero(can_match & is_open)

            shared_positions = np.flatnonzero(weights > 0)
            shared_positions = shared_positions[
                np.lexsort(
                    (
                        chunks.shingles.hashes[shared_positions],
                        weights[shared_positions],
                    )
                )
            ]
            rarity_order = np.concatenate(
                [np.flatnonzero(weights <= 0), shared_positions]
            )
            ranks = np.empty(len(rarity_order), np.int32)
            ranks[rarity_order] = np.arange(len(rarity_order))
            ranks = np.sort(chunks.rows(ranks[chunks.first_places], windows))
            is_first = np.diff(ranks, prepend=-1) != 0
            sizes = chunks.sizes[windows, None]
            max_overlap = sizes - np.cumsum(is_first, axis=1) + 1
            is_probe = is_first & (max_overlap >= rule.threshold * sizes - _EPSILON)
            is_probe &= ranks >= np.count_nonzero(weights <= 0)
            max_sizes = np.minimum(
                max_overlap / rule.threshold + max_overlap - sizes + _EPSILON,
                chunks.tokens,
            )

            windows = windows[np.nonzero(is_probe)[0]]
            positions = rarity_order[ranks[is_probe]]
            chunk_indices = chunks.shingles.owners[positions]
            columns = {
                name: batch[name].take(chunk_indices) for name in ("piece", "doc_id")
            } | {
                "shingle": chunks.shingles.hashes[positions].view(np.int64),
                "most": max_sizes[is_probe].astype(np.int32),
            }
            local_indices = (windows - chunks.window_bounds[chunk_indices]).astype(
                np.int32
            )
            groups = pa.table(columns | {"window": local_indices}).group_by(
                [*columns], use_threads=False
            )
            probes = groups.aggregate([("window", "list")])
            yield from probes.rename_columns([*columns, "windows"]).to_batches()

    schema = "piece bigint, doc_id bigint, shingle bigint, most int, windows array<int>"
    query_chunks_df = chunks_df.where(
        array_contains("is_open", True) & (array_max("shared.weight") > 0)
    )
    return query_chunks_df.mapInArrow(extract_probes, schema)


def _build_shingle_index(chunks_df: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Build an inverted index over the windows that have enough shared shingles to be a match.

    ``size`` is the minimum distinct shingle count among the chunk's eligible windows that contain
    the shingle.
    """

    def extract_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            chunks = _ChunkWindows(batch["text"], rule)
            is_shared = chunks.looked_up(batch["shared"]) >= 0
            windows = np.flatnonzero(
                chunks.distinct(is_shared) >= rule.threshold * chunks.sizes - _EPSILON
            )
            positions = chunks.rows(chunks.first_places, windows)
            min_sizes = np.full(len(is_shared), chunks.tokens + 1)
            np.minimum.at(
                min_sizes,
                positions.ravel(),
                np.repeat(chunks.sizes[windows], chunks.tokens),
            )
            should_index = is_shared & (min_sizes <= chunks.tokens)
            chunk_indices, _, hashes = chunks.shingles.take(should_index)
            yield pa.record_batch(
                {
                    "source_piece": batch["piece"].take(chunk_indices),
                    "source_id": batch["doc_id"].take(chunk_indices),
                    "shingle": hashes.view(np.int64),
                    "size": min_sizes[should_index].astype(np.int32),
                }
            )

    schema = "source_piece bigint, source_id bigint, shingle bigint, size int"
    return chunks_df.select("piece", "doc_id", "text", "shared").mapInArrow(
        extract_postings, schema
    )


def _find_earliest_matches(
    pairs_df: DataFrame, chunks_df: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Verify candidate chunk pairs and keep the earliest matching source for each window."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES, ("text", "source")):
            query, other = (
                _ChunkWindows(batch[name], rule) for name in ("text", "source")
            )
            best = _find_best_matches(query, other, batch["windows"])
            windows, source_windows, similarities = (
                values[best[2] >= rule.threshold] for values in best
            )
            pair_indices = query.windows.runs.owners[windows]
            rows = batch.drop_columns(["text", "source", "windows"]).take(pair_indices)
            query_offsets, source_offsets = (
                rows[name].to_numpy() for name in ("start_byte", "source_start")
            )
            yield pa.record_batch(
                {
                    name: rows[name]
                    for name in ("piece", "doc_id", "row_hash", "source_id")
                }
                | {
                    "window": (windows - query.window_bounds[pair_indices]).astype(
                        np.int32
                    ),
                    "start_byte": query_offsets + query.windows.start_bytes[windows],
                    "end_byte": query_offsets + query.windows.end_bytes[windows],
                    "source_start": source_offsets
                    + other.windows.start_bytes[source_windows],
                    "source_end": source_offsets
                    + other.windows.end_bytes[source_windows],
                    "similarity": similarities,
                }
            )

    texts_df = chunks_df.select("piece", "doc_id", "start_byte", "text", "row_hash")
    sources_df = texts_df.drop("row_hash").toDF(
        "source_piece", "source_id", "source_start", "source"
    )
    # Size partitions by row count: pair rows are narrow, so bytes understate the comparison cost.
    parallelism = pairs_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, pairs_df.count() // _PAIRS_PER_TASK)
    text_pairs_df = pairs_df.join(sources_df, "source_piece").join(texts_df, "piece")
    matches_df = text_pairs_df.repartition(
        n_partitions, "piece", "source_piece"
    ).mapInArrow(
        verify_pairs,
        "piece bigint, doc_id bigint, row_hash bigint, source_id bigint, window int, "
        "start_byte bigint, end_byte bigint, source_start bigint, source_end bigint, "
        "similarity double",
    )
    window_keys = ["piece", "window", "doc_id", "row_hash", "start_byte", "end_byte"]
    earliest_match = F.min(
        struct("source_id", "source_start", "source_end", "similarity")
    )
    return (
        matches_df.groupBy(window_keys)
        .agg(earliest_match.alias("first"))
        .select(*window_keys, "first.*")
    )


def _find_best_matches(
    query: _ChunkWindows, other: _ChunkWindows, query_windows: pa.ListArray
) -> list[np.ndarray]:
    """Return the query window indices, their best matches in ``other`` and the Jaccard similarities."""
    query_positions = query.first_places
    source_positions = find_first_positions(other.shingles, query.shingles)
    matches = []
    for i, local_indices in enumerate(query_windows.to_numpy(zero_copy_only=False)):
        windows = query.window_bounds[i] + local_indices
        source_windows = np.arange(*other.window_bounds[i : i + 2])
        query_sets = query.rows(query_positions, windows)
        bounds = query_sets.min(), query_sets.max() + 1
        overlap = (
            _incidence_matrix(query_sets, *bounds)
            @ _incidence_matrix(other.rows(source_positions, source_windows), *bounds).T
        )
        similarities = overlap / (
            query.sizes[windows, None] + other.sizes[source_windows] - overlap
        )
        matches.append(
            (
                windows,
                source_windows[similarities.argmax(axis=1)],
                similarities.max(axis=1),
            )
        )
    return [np.concatenate(values) for values in zip(*matches)]


def _incidence_matrix(sets: np.ndarray, low: int, high: int) -> np.ndarray:
    """Return a binary matrix indicating which values in ``[low, high)`` each row contains."""
    matrix = np.zeros((len(sets), high - low + 2), np.float32)
    matrix[np.arange(len(sets))[:, None], np.clip(sets, low - 1, high) - (low - 1)] = 1
    return matrix[:, 1:-1]


def _collect_distinct_windows() -> Column:
    return array_distinct(flatten(collect_list("windows"))).alias("windows")


def _filter_unmatched_probes(probes_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    matched_windows_df = matches_df.groupBy("piece").agg(
        collect_list("window").alias("settled")
    )
    unmatched_windows = coalesce(array_except("windows", "settled"), "windows")
    remaining_df = probes_df.join(matched_windows_df, "piece", "left").withColumn(
        "windows", unmatched_windows
    )
    return remaining_df.where(size("windows") > 0).drop("settled")
