"""Find exact and near-duplicate passages across documents, and remove the later occurrences.

1. For each of several hash functions, a Cartesian tree over a text's shingles gives its compact
   windows: the ranges whose subsequences share a MinHash value, their *signature*.
2. A window whose signature recurs is paired with the first occurrence only, so the number of hits
   is linear rather than quadratic in the number of documents that share a passage.
3. An interval join finds where hits from enough hash functions overlap in both documents. Those two
   excerpts are extracted and compared word by word.
4. The first occurrence of a signature may contain only a fragment of a passage, in which case the
   full copies are never paired. Windows with many hits but no exact match are therefore matched by
   content hash, which guarantees that all exact duplicates are found.
5. Near duplicates can be missed in the same way. An exact similarity search therefore compares each
   unmatched window that has enough recurring signatures against all windows that have enough.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from pricelake.llm.compact_windows import build_compact_windows
from pricelake.llm.joins import broadcast_if_small
from pricelake.llm.passage_matching import Windows, find_matching_spans
from pricelake.llm.similar_windows import (
    WINDOWS_PER_CHUNK,
    SimilarityRule,
    find_similar_windows,
)
from pricelake.llm.words import (
    TokenizedTexts,
    enumerate_groups,
    mix64,
    slice_text_batches,
)
from pricelake.session import stored

_HASH_INDEX_BITS = 4
_LOW_32_BITS_MASK = 2**32 - 1
_SOLE, _FIRST, _LATER = range(3)
_SPAN_SCHEMA = "doc_id bigint, row_hash bigint, start_byte bigint, end_byte bigint"


@dataclass(frozen=True)
class PassageSearchSettings:
    """Settings for duplicate passage detection.

    A passage consists of windows of ``window_words`` words that each match an earlier window. Two
    windows match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``similarity``, after ASCII lowercasing. They are compared if ``votes`` of ``hashes``
    MinHash values agree: always for identical windows, and by default with probability 0.993 at
    the threshold.
    """

    window_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 5
    votes: int = 2

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shingle_words <= self.window_words
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "a window must hold a shingle, and similarity lie in (0, 1]"
            )
        if not 1 <= self.votes <= self.hashes <= 2**_HASH_INDEX_BITS:
            raise ValueError(f"1 <= votes <= hashes <= {2**_HASH_INDEX_BITS} must hold")


def find_repeated_passages(
    docs: DataFrame, settings: PassageSearchSettings = PassageSearchSettings()
) -> DataFrame:
    """Return the passages of each document that duplicate text in a document with a smaller id.

    Each row has the duplicate's ``doc_id``, ``row_hash`` and UTF-8 byte range, from ``start_byte``
    to ``end_byte`` (exclusive); the ``source_id`` with ``source_start`` and ``source_end``; and the
    minimum ``similarity`` over the passage's windows. Pass a materialized DataFrame, so that a
    retried task reads its rows in the same order.

    A null text, or one shorter than a window, has no passages, and duplicates within a document
    are ignored. Rows that share an id are one document. Rows with a null id are skipped, since the
    output could not reference them. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.where(isnotnull("doc_id")).select(col("doc_id").cast("bigint"), "text")
    recurring = stored(_find_recurring_windows(texts, settings))
    hits = stored(_pair_with_first_occurrence(recurring))
    candidates = stored(_find_candidate_spans(hits, settings))
    saturated = stored(_find_saturated_documents(hits, settings))

    doc_ids = candidates.select(explode(array("doc_id", "source_id")).alias("doc_id"))
    doc_ids = broadcast_if_small(
        stored(doc_ids.union(saturated.select("doc_id")).distinct())
    )
    candidate_texts = _lookup_texts(doc_ids, texts)
    verified = stored(_verify_candidates(candidates, candidate_texts, settings))
    missed = _find_missed_repeats(saturated, verified, candidate_texts, settings)
    known_spans = verified.unionByName(stored(missed).withColumn("verbatim", lit(True)))
    rule = SimilarityRule(
        settings.window_words, settings.shingle_words, settings.similarity
    )
    near_matches = find_similar_windows(
        stored(_extract_candidate_excerpts(recurring, known_spans, texts, settings)),
        rule,
    )
    pair_keys = ["doc_id", "row_hash", "source_id"]
    spans = reduce(DataFrame.unionByName, near_matches, known_spans.drop("verbatim"))
    return (
        _with_island(spans, pair_keys, "start_byte", "end_byte", "island")
        .groupBy(*pair_keys, "island")
        .agg(*_span_bound_aggregates(), F.min("similarity").alias("similarity"))
        .drop("island")
    )


def get_first_occurrences(passages: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and merged byte ranges of the sources in `find_repeated_passages`."""
    ranges = passages.groupBy(
        col("source_id").alias("doc_id"), col("source_start").alias("start_byte")
    ).agg(F.max("source_end").alias("end_byte"))
    return _merged(ranges, ["doc_id"])


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove `find_repeated_passages` spans from ``text``. Other columns pass through unchanged."""
    row_key = struct(col("doc_id").cast("bigint").alias("doc_id"), "row_hash").alias(
        "name"
    )
    spans_to_remove = stored(
        _merged(passages, ["doc_id", "row_hash"])
        .groupBy(row_key)
        .agg(sort_array(collect_list(struct("start_byte", "end_byte"))).alias("cuts"))
    )
    rows = docs.select(
        "doc_id", xxhash64("text").alias("row_hash"), struct("*").alias("row")
    )
    text = col("row.text")
    retained_segments = zip_with(
        array_prepend(col("cuts.end_byte"), 0),
        array_append(col("cuts.start_byte"), octet_length(text)),
        lambda start, end: _slice_bytes(text.cast("binary"), start, end).cast("string"),
    )
    updated_row = col("row").withField(
        "text", coalesce(array_join(retained_segments, ""), text)
    )
    joined = rows.select(row_key, "row").join(spans_to_remove, "name", "left")
    return joined.select(updated_row.alias("row")).select("row.*")


def _find_recurring_windows(
    texts: DataFrame, settings: PassageSearchSettings
) -> DataFrame:
    """Return the ``signature``, ``doc_id`` and ``extent`` of the windows whose signature recurs.

    Duplicates within a batch are detected map-side. Only a batch's first window per signature is
    compared across batches. The rest are salted, so a hot signature doesn't cause partition skew.
    """

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            windows = pa.concat_batches(
                [
                    _build_windows(chunk, settings)
                    for chunk in slice_text_batches([batch])
                ]
            )
            codes, _ = pd.factorize(windows["signature"].to_numpy())
            is_duplicate = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
            role = np.select(
                [is_duplicate, np.bincount(codes)[codes] > 1], [_LATER, _FIRST], _SOLE
            )
            yield windows.append_column("role", pa.array(role, pa.int8()))

    schema = "signature bigint, doc_id bigint, extent bigint, role tinyint"
    salt = when(col("role") == _LATER, pmod(F.hash("doc_id"), lit(2**16)) + 2)
    windows = texts.mapInArrow(generate_windows, schema).withColumn(
        "role", coalesce(salt, "role")
    )
    window_spec = Window.partitionBy("signature", greatest("role", lit(_FIRST)))
    is_recurring = (col("role") != _SOLE) | (count("*").over(window_spec) > 1)
    return (
        windows.withColumn("recurs", is_recurring)
        .where("recurs")
        .drop("role", "recurs")
    )


def _build_windows(
    batch: pa.RecordBatch, settings: PassageSearchSettings
) -> pa.RecordBatch:
    """Return the compact windows of a batch of texts, for all hash functions.

    The low bits of a signature hold the hash function index. An ``extent`` packs the start and end
    byte offsets of the part of the tree node's range that its shortest subsequences cover; longer
    subsequences are chains of those.
    """
    words = TokenizedTexts(batch["text"], lower=True)
    shingles = words.runs(settings.shingle_words)
    bounds = np.searchsorted(shingles.owners, np.arange(len(batch) + 1))
    n_shingles = settings.window_words - settings.shingle_words + 1
    window_batches = []
    for hash_index in range(settings.hashes):
        hashes = mix64(shingles.hashes, hash_index)
        starts, min_positions, ends = build_compact_windows(hashes, bounds, n_shingles)
        first_words = shingles.firsts[
            np.maximum(starts, min_positions - n_shingles + 1)
        ]
        last_words = (
            shingles.firsts[np.minimum(ends, min_positions + n_shingles) - 1]
            + settings.shingle_words
            - 1
        )
        text_indices = shingles.owners[min_positions]
        text_offsets = words.text_starts[text_indices]
        columns = {
            "signature": shingles.hashes[min_positions].view(np.int64)
            << _HASH_INDEX_BITS
            | hash_index,
            "doc_id": batch["doc_id"].take(text_indices),
            "extent": (words.starts[first_words] - text_offsets) << 32
            | (words.ends[last_words] - text_offsets),
        }
        window_batches.append(pa.record_batch(columns))
    return pa.concat_batches(window_batches)


def _pair_with_first_occurrence(windows: DataFrame) -> DataFrame:
    """Pair each later window with the first occurrence of its signature."""
    position = struct("doc_id", "extent")
    first_occurrences = stored(
        windows.groupBy("signature").agg(F.min(position).alias("first"))
    )
    return (
        windows.join(broadcast_if_small(first_occurrences), "signature")
        .where(position != col("first"))
        .select(
            *_unpack_window_columns(),
            col("first.doc_id").alias("source_id"),
            shiftright("first.extent", 32).alias("source_start"),
            col("first.extent").bitwiseAND(_LOW_32_BITS_MASK).alias("source_end"),
        )
    )


def _find_candidate_spans(
    hits: DataFrame, settings: PassageSearchSettings
) -> DataFrame:
    """Merge hits that overlap in both documents, and keep spans where enough hashes agree."""
    pair_keys = ["doc_id", "source_id"]
    cross_doc_hits = hits.where(col("doc_id") != col("source_id"))
    doc_islands = _with_island(
        cross_doc_hits, pair_keys, "start_byte", "end_byte", "island"
    )
    pair_islands = _with_island(
        doc_islands, [*pair_keys, "island"], "source_start", "source_end", "origin"
    )
    return (
        pair_islands.groupBy(*pair_keys, "island", "origin")
        .agg(*_span_bound_aggregates(), _count_hash_votes().alias("votes"))
        .where(col("votes") >= settings.votes)
        .drop("island", "origin", "votes")
    )


def _find_saturated_documents(
    hits: DataFrame, settings: PassageSearchSettings
) -> DataFrame:
    """Return the byte ranges of all ``hits`` in documents that could contain a missed duplicate."""
    ranges = collect_list(struct("start_byte", "end_byte")).alias("hits")
    hits_by_doc = hits.groupBy("doc_id").agg(ranges, _count_hash_votes().alias("votes"))
    return hits_by_doc.where(col("votes") > settings.hashes - settings.votes).drop(
        "votes"
    )


def _lookup_texts(doc_ids: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(doc_ids, "doc_id", "left_semi").select(
        "doc_id", xxhash64("text").alias("row_hash"), col("text").cast("binary")
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, settings: PassageSearchSettings
) -> DataFrame:
    """Extract both excerpts of each candidate pair, and return their matching spans."""

    def compare_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, columns=("text", "source")):
            query, source = (
                Windows(batch[side], settings.window_words)
                for side in ("text", "source")
            )
            spans = find_matching_spans(
                query, source, settings.shingle_words, settings.similarity
            )
            rows = batch.drop_columns(["text", "source"]).take(spans.pop("owner"))
            for start_col, end_col in (
                ("start_byte", "end_byte"),
                ("source_start", "source_end"),
            ):
                offsets = rows[start_col].to_numpy()
                spans |= {
                    start_col: spans[start_col] + offsets,
                    end_col: spans[end_col] + offsets,
                }
            yield pa.record_batch(
                {c: rows[c] for c in ("source_id", "doc_id", "row_hash")} | spans
            )

    sources = texts.select(
        col("doc_id").alias("source_id"), col("text").alias("source")
    )
    excerpts = (
        candidates.join(sources, "source_id")
        .withColumn(
            "source",
            _slice_bytes(col("source"), col("source_start"), col("source_end")),
        )
        .join(texts, "doc_id")
        .withColumn(
            "text", _slice_bytes(col("text"), col("start_byte"), col("end_byte"))
        )
    )
    return excerpts.mapInArrow(
        compare_excerpts,
        f"source_id bigint, {_SPAN_SCHEMA}, source_start bigint, source_end bigint, similarity double, "
        "verbatim boolean",
    )


def _find_missed_repeats(
    saturated: DataFrame,
    verified: DataFrame,
    texts: DataFrame,
    settings: PassageSearchSettings,
) -> DataFrame:
    """Return the exact duplicates that pairing with first occurrences can miss.

    A duplicate is missed only if its source is the first occurrence for too few hash functions.
    For all the others, both the source and the duplicate are hits. It is therefore enough to match,
    by content hash, the windows that have that many hits and are not known exact duplicates.
    """

    def extract_unmatched_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            windows = Windows(batch["text"], settings.window_words)
            is_candidate = (
                windows.times_within(batch["hits"]) > settings.hashes - settings.votes
            )
            is_candidate &= windows.times_within(batch["copies"]) == 0
            text_indices, _, hashes = windows.runs.take(is_candidate)
            yield pa.record_batch(
                {
                    "content": hashes.view(np.int64),
                    "doc_id": batch["doc_id"].take(text_indices),
                    "row_hash": batch["row_hash"].take(text_indices),
                    "start_byte": windows.start_bytes[is_candidate],
                    "end_byte": windows.end_bytes[is_candidate],
                }
            )

    ranges = collect_list(struct("start_byte", "end_byte")).alias("copies")
    exact_spans = verified.where("verbatim").groupBy("doc_id", "row_hash").agg(ranges)
    documents = texts.join(saturated, "doc_id").join(
        exact_spans, ["doc_id", "row_hash"], "left"
    )
    windows = stored(
        documents.mapInArrow(
            extract_unmatched_windows, f"content bigint, {_SPAN_SCHEMA}"
        )
    )

    hash_stats = windows.groupBy("content").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("several")
    )
    shared_hashes = broadcast_if_small(
        stored(hash_stats.where("several").select("content"))
    )
    windows = stored(windows.join(shared_hashes, "content", "left_semi"))
    first_position = F.min(struct("doc_id", "start_byte", "end_byte")).alias("first")
    sources = (
        windows.groupBy("content").agg(first_position).select("content", "first.*")
    )
    sources = stored(sources.toDF("content", "source_id", "source_start", "source_end"))
    duplicates = windows.join(broadcast_if_small(sources), "content").where(
        "doc_id > source_id"
    )
    return duplicates.drop("content").withColumn("similarity", lit(1.0))


def _extract_candidate_excerpts(
    recurring: DataFrame,
    known_spans: DataFrame,
    texts: DataFrame,
    settings: PassageSearchSettings,
) -> DataFrame:
    """Extract the windows that have enough recurring signatures to be either side of a match.

    Exact duplicates are skipped, since their sources occur earlier and are equally similar to any
    window. ``is_open`` flags the windows that are not contained in any of ``known_spans``.
    """

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            windows = Windows(batch["text"], settings.window_words)
            has_enough_votes = windows.times_within(batch["ranges"]) >= settings.votes
            candidates = np.flatnonzero(
                has_enough_votes & (windows.times_within(batch["copies"]) == 0)
            )
            text_indices, start_words, _ = windows.runs.take(candidates)
            is_disjoint = (
                np.diff(start_words, prepend=-settings.window_words)
                >= settings.window_words
            )
            local_chunk_ids = (
                start_words - np.maximum.accumulate(start_words * is_disjoint)
            ) // WINDOWS_PER_CHUNK
            chunk_starts = np.flatnonzero(
                is_disjoint | (np.diff(local_chunk_ids, prepend=0) != 0)
            )

            first_windows = candidates[chunk_starts]
            last_windows = np.maximum.reduceat(candidates, chunk_starts)
            text_indices = text_indices[chunk_starts]
            start_bytes = windows.start_bytes[first_windows]
            spans, full_texts = (
                zip(text_indices, start_bytes, windows.end_bytes[last_windows]),
                batch["text"].to_pylist(),
            )
            chunk_ids, positions = enumerate_groups(last_windows - first_windows + 1)
            is_unmatched = (
                windows.times_within(batch["matched"])[
                    first_windows[chunk_ids] + positions
                ]
                == 0
            )
            bounds = np.append(np.flatnonzero(positions == 0), len(positions))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_indices),
                    "row_hash": batch["row_hash"].take(text_indices),
                    "start_byte": start_bytes,
                    "text": pa.array(
                        [full_texts[i][start:end] for i, start, end in spans],
                        pa.binary(),
                    ),
                    "is_open": pa.ListArray.from_arrays(
                        bounds.astype(np.int32), is_unmatched
                    ),
                }
            )

    span = struct("start_byte", "end_byte").alias("span")
    ranges = stored(
        recurring.select(_unpack_window_columns())
        .groupBy("doc_id")
        .agg(collect_list(span).alias("ranges"), _count_hash_votes().alias("votes"))
        .where(col("votes") >= settings.votes)
    )
    span_list = collect_list(struct("row_hash", "verbatim", span)).alias("known")
    documents = (
        _lookup_texts(broadcast_if_small(ranges.select("doc_id")), texts)
        .join(ranges.hint("merge"), "doc_id")
        .join(
            known_spans.groupBy("doc_id").agg(span_list).hint("merge"), "doc_id", "left"
        )
        .withColumn(
            "known", F.filter("known", lambda match: match.row_hash == col("row_hash"))
        )
        .withColumn("copies", F.filter("known", lambda match: match.verbatim)["span"])
        .withColumn("matched", col("known.span"))
        .drop("known")
    )
    chunks = documents.mapInArrow(
        extract_chunks,
        "doc_id bigint, row_hash bigint, start_byte bigint, text binary, is_open array<boolean>",
    )
    chunk_key = xxhash64("doc_id", "row_hash", "start_byte")
    return chunks.withColumn("piece", chunk_key).dropDuplicates(["piece"])


def _with_island(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Label each range with the start of its group of overlapping ranges (gaps and islands)."""
    window_spec = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_start = when(
        prev_max_end.isNull() | (col(start_col) > prev_max_end), col(start_col)
    )
    return df.withColumn(output_col, island_start).withColumn(
        output_col, F.max(output_col).over(window_spec)
    )


def _merged(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    islands = _with_island(ranges, keys, "start_byte", "end_byte", "island")
    return (
        islands.groupBy(*keys, "island")
        .agg(*_span_bound_aggregates()[:2])
        .drop("island")
    )


def _unpack_window_columns() -> list[Column]:
    """Unpack a compact window's hash function index, document id and byte range."""
    return [
        col("signature")
        .bitwiseAND(2**_HASH_INDEX_BITS - 1)
        .cast("int")
        .alias("hash_no"),
        col("doc_id"),
        shiftright("extent", 32).alias("start_byte"),
        col("extent").bitwiseAND(_LOW_32_BITS_MASK).alias("end_byte"),
    ]


def _span_bound_aggregates() -> list[Column]:
    return [
        F.min("start_byte").alias("start_byte"),
        F.max("end_byte").alias("end_byte"),
        F.min("source_start").alias("source_start"),
        F.max("source_end").alias("source_end"),
    ]


def _count_hash_votes() -> Column:
    """Count the distinct hash functions in a group of hits."""
    return bit_count(bit_or(expr("shiftleft(1, hash_no)")))


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, (start + 1).cast("int"), (end - start).cast("int"))
