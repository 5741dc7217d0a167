"""Build the two disjoint feature views used to train the quality classifiers.

``content`` holds text features: character and word distributions, and repetition rates.
``metadata`` holds page-level features like those in a crawl index: categorical columns (such as
source and language), numeric columns, and size in bytes, lines and words and after compression.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, pmod, xxhash64

from pricelake.llm.words import TokenizedTexts, slice_text_batches

VIEWS = ("content", "metadata")

_WORD_BUCKETS = 32
_WORD_LENGTHS = 16
_TAG_BUCKETS = 64
_REPEAT_WIDTHS = (1, 2, 5)
# One bin for control characters, one per printable ASCII character, and one for all other bytes.
_BYTE_CLASSES = np.array([0, *range(32, 128)])
_PAGE_SIZES = 6


def get_view_dimensions(numeric_cols: Sequence[str]) -> dict[str, int]:
    """Return the number of features in each view."""
    return {
        "content": len(_BYTE_CLASSES)
        + _WORD_BUCKETS
        + _WORD_LENGTHS
        + len(_REPEAT_WIDTHS),
        "metadata": _TAG_BUCKETS + len(numeric_cols) + _PAGE_SIZES,
    }


def build_document_views(
    docs_df: DataFrame,
    row_hash: Column,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Return ``doc_id``, ``row_hash``, ``n_words`` and both views, packed for `unpack_features`.

    A null categorical value is treated as its own category. Null, negative and infinite numeric
    values are treated as 0.
    """
    buckets = [
        pmod(xxhash64(lit(name), name), lit(_TAG_BUCKETS)) for name in categorical_cols
    ]
    numeric_values = [
        coalesce(col(name).cast("double"), lit(0.0)) for name in numeric_cols
    ]
    input_df = docs_df.select(
        col("doc_id").cast("bigint"),
        row_hash.alias("row_hash"),
        "text",
        array(*buckets).cast("array<bigint>").alias("tags"),
        array(*numeric_values).cast("array<double>").alias("measures"),
    )
    schema = "doc_id bigint, row_hash bigint, n_words bigint, content binary, metadata binary"
    return input_df.mapInArrow(_extract_features, schema)


def unpack_features(packed: pa.Array | pa.ChunkedArray, n_features: int) -> np.ndarray:
    """Decode a packed view into a feature matrix with one row per document."""
    return np.frombuffer(b"".join(packed.to_pylist()), np.float16).reshape(
        -1, n_features
    )


def _pack_features(features: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in features.astype(np.float16)], pa.binary())


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = TokenizedTexts(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_hash": batch["row_hash"],
                "n_words": words.counts,
                "content": _pack_features(_content_features(words)),
                "metadata": _pack_features(_metadata_features(words, batch)),
            }
        )


def _content_features(words: TokenizedTexts) -> np.ndarray:
    doc_indices = np.repeat(np.arange(len(words)), words.counts)
    length_bins = np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1
    buckets = (words.hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64)
    histograms = [
        np.add.reduceat(words.byte_counts(), _BYTE_CLASSES, axis=1),
        _histogram(doc_indices, buckets, len(words), _WORD_BUCKETS),
        _histogram(doc_indices, length_bins, len(words), _WORD_LENGTHS),
    ]
    sqrt_frequencies = [
        np.sqrt(h / np.maximum(h.sum(1, keepdims=True), 1)) for h in histograms
    ]
    repeat_rates = [
        words.per_text(ngrams.owners[ngrams.repeated()])
        / np.maximum(words.per_text(ngrams.owners), 1)
        for ngrams in map(words.runs, _REPEAT_WIDTHS)
    ]
    return np.column_stack([*sqrt_frequencies, *repeat_rates])


def _metadata_features(words: TokenizedTexts, batch: pa.RecordBatch) -> np.ndarray:
    buckets, numeric_values = (
        batch[name].flatten().to_numpy().reshape(len(batch), -1)
        for name in ("tags", "measures")
    )
    doc_indices = np.repeat(np.arange(len(batch)), buckets.shape[1])
    codec = pa.Codec("lz4_raw")
    offsets = words.text_starts
    n_bytes = np.diff(offsets)
    n_compressed_bytes = np.array(
        [
            codec.compress(words.data[start:end]).size
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    n_lines = np.diff(np.searchsorted(np.flatnonzero(words.data == 10), offsets))
    return np.column_stack(
        [
            _histogram(doc_indices, buckets.ravel(), len(batch), _TAG_BUCKETS),
            np.log1p(np.maximum(np.nan_to_num(numeric_values, posinf=0.0), 0)),
            np.log(n_bytes),
            np.log(n_lines),
            np.log(n_bytes / np.maximum(words.counts, 1)),
            np.log(n_compressed_bytes / n_bytes),
            n_compressed_bytes / n_bytes,
            1 / np.sqrt(n_bytes),
        ]
    )


def _histogram(
    doc_indices: np.ndarray, bins: np.ndarray, n_docs: int, n_bins: int
) -> np.ndarray:
    return np.bincount(doc_indices * n_bins + bins, minlength=n_docs * n_bins).reshape(
        n_docs, n_bins
    )
