"""An n-gram language model that stores its counts in log-frequency Bloom filters.

Training counts every n-gram in the corpus. The n-gram hashes are range-partitioned into blocks,
whose number scales with the corpus size, and one task builds each block's filter. Each block also
stores exact unigram counts, which provide a baseline to compare the model against.

A model within the size threshold is broadcast, so scoring needs no shuffle. A larger model stays
distributed, and each document batch's distinct n-grams are shuffled to their blocks for lookup.
Both strategies produce the same scores.

Tokens are the words of a text, with ASCII letters lowercased, followed by one end token.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from pricelake.llm.count_filter import build_filter, probe_counts
from pricelake.llm.words import (
    TokenizedTexts,
    enumerate_groups,
    mix64,
    slice_text_batches,
)
from pricelake.session import stored

MODEL_BROADCAST_BYTES = 256 * 1024 * 1024

_SLICE_BYTES = 3 * 1024 * 1024
_BATCH_ROW_BITS = 10
_BLOCKS_PER_SHARD = 8
_MAX_BUILD_TASKS = 100_000
_BLOCK_ARRAYS = ("filter", "tokens", "counts")
_ORDER_BITS = 3
_ORDER_MASK = np.uint64(2**_ORDER_BITS - 1)
_BOUNDARY_TOKEN = np.uint64(2**63)
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

# Maps distinct n-gram keys to their estimated and exact counts.
Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class NgramSettings:
    """Model ``order``, smoothing and storage settings.

    Unigrams use additive smoothing with a pseudocount of 0.5. A higher-order n-gram's relative
    frequency is interpolated with the next lower order's probability. Its weight approaches
    ``trust`` as the context count grows, reaching half of it at ``half_trust_count``. Each block
    stores the n-grams of about ``block_text_bytes`` of text, in a filter sized by
    ``bits_per_entry``.
    """

    order: int = 2
    trust: float = 0.8
    half_trust_count: float = 200.0
    block_text_bytes: int = 12 * 1024 * 1024
    bits_per_entry: int = 14

    def __post_init__(self) -> None:
        if not 1 <= self.order < 2**_ORDER_BITS:
            raise ValueError(f"order must be from 1 to {2**_ORDER_BITS - 1}")
        if not 0 <= self.trust < 1 or self.half_trust_count <= 0:
            raise ValueError("trust must be below 1, and half_trust_count positive")


class NgramModel(NamedTuple):
    """A materialized DataFrame of ``n_blocks`` blocks, with token totals from training."""

    blocks: DataFrame
    n_blocks: int
    size_bytes: int
    train_tokens: int
    distinct_tokens: int
    settings: NgramSettings


class Shard(NamedTuple):
    """Consecutive blocks in memory: their filters, delimited by ``bounds``, and exact counts."""

    first_block: int
    n_blocks: int
    bounds: np.ndarray
    filters: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray

    def lookup(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return estimated counts for all keys, and exact counts for unigrams (0 otherwise)."""
        exact = np.zeros(len(keys), np.int64)
        unigram_idx = np.flatnonzero(
            (keys & _ORDER_MASK == 1) & (keys <= self.tokens[-1:].sum())
        )
        unigram_idx = unigram_idx[np.argsort(keys[unigram_idx])]
        token_idx = np.searchsorted(self.tokens, keys[unigram_idx])
        exact[unigram_idx] = np.where(
            self.tokens[token_idx] == keys[unigram_idx], self.counts[token_idx], 0
        )
        block_idx = _assign_blocks(keys, self.n_blocks) - self.first_block
        sizes = np.diff(self.bounds)[block_idx]
        return probe_counts(self.filters, keys, self.bounds[block_idx], sizes), exact


class Ngrams:
    """The n-grams ending at each position in a batch of texts padded with boundary tokens.

    ``keys[n - 1]`` holds the n-gram hashes, with ``n`` in their low bits. ``places`` holds offsets
    from each text's start boundary, which serves only as context, so an n-gram is valid from
    position ``n - 1`` onwards.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, order: int):
        words = TokenizedTexts(texts, lower=True)
        self.n_tokens = words.counts + 1
        self.owners, self.places = enumerate_groups(words.counts + 2)
        tokens = np.full(len(self.owners), _BOUNDARY_TOKEN)
        tokens[(self.places > 0) & (self.places <= words.counts[self.owners])] = (
            words.hashes
        )
        self.keys = np.empty((order, len(tokens)), np.uint64)
        for n in range(1, order + 1):
            hashes = tokens if n == 1 else mix64(np.roll(self.keys[n - 2], 1)) ^ tokens
            self.keys[n - 1] = hashes & ~_ORDER_MASK | np.uint64(n)

    def occurrences(self) -> np.ndarray:
        """Return the key of every n-gram that ends at a token."""
        return np.concatenate(
            [keys[self.places >= max(n, 1)] for n, keys in enumerate(self.keys)]
        )


def train_ngram_model(
    docs: DataFrame, settings: NgramSettings = NgramSettings()
) -> NgramModel:
    """Train a model by counting the n-grams in each row's full ``text``.

    Null text is treated as empty and contributes one end token. Rows are not deduplicated. A model
    trained on empty input assigns probability 1 to every text.
    """
    texts = docs.select("text")
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_blocks = max(
        1, ceil(text_bytes * max(1, settings.order - 1) / settings.block_text_bytes)
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            occurrences = Ngrams(batch["text"], settings.order).occurrences()
            keys, counts = np.unique(occurrences, return_counts=True)
            yield _partition_by_block(keys, n_blocks, counts=counts.astype(np.int32))

    blocks = stored(
        texts.mapInArrow(
            count_ngrams, "block int, keys array<bigint>, counts array<int>"
        )
        .repartitionById(min(n_blocks, _MAX_BUILD_TASKS), "block")
        .groupBy("block")
        .applyInArrow(
            lambda partial_counts: _build_block(
                partial_counts, settings.bits_per_entry
            ),
            "block int, filter binary, tokens binary, counts binary, total bigint",
        )
    )
    block_bytes = sum(octet_length(name).cast("bigint") for name in _BLOCK_ARRAYS)
    totals = blocks.agg(
        F.sum(block_bytes), F.sum("total"), F.sum(octet_length("tokens"))
    ).first()
    size_bytes, train_tokens, token_bytes = (total or 0 for total in totals)
    return NgramModel(
        blocks, n_blocks, size_bytes, train_tokens, token_bytes // 8, settings
    )


def score_texts(
    docs: DataFrame, model: NgramModel, broadcast_bytes: int = MODEL_BROADCAST_BYTES
) -> DataFrame:
    """Score each row's full ``text``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``score`` (log10
    probability under the model) and ``base_score`` (log10 probability under the exact unigram
    model, with a pseudocount of 0.5 for each token and for one unknown token). Null text is treated
    as empty. Rows with null or duplicate ids are scored independently. Other columns are ignored,
    and empty input yields no rows.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    scorer = _Scorer(
        model.settings, model.train_tokens + 0.5 * (model.distinct_tokens + 1)
    )
    score_fn = (
        _score_with_broadcast
        if model.size_bytes <= broadcast_bytes
        else _score_with_shuffle
    )
    return score_fn(texts, model.blocks, model.n_blocks, scorer)


class _Scorer(NamedTuple):
    settings: NgramSettings
    token_mass: float

    def scores(self, docs: pa.RecordBatch, lookup: Lookup) -> pa.RecordBatch:
        ngrams = Ngrams(docs["text"], self.settings.order)
        codes, keys = pd.factorize(ngrams.keys.ravel())
        estimates, exact = lookup(keys)
        codes = codes.reshape(ngrams.keys.shape)
        counts, exact = estimates[codes], exact[codes[0]]

        probs = (counts[0] + 0.5) / self.token_mass
        for n in range(1, self.settings.order):
            context_counts = np.where(ngrams.places >= n, np.roll(counts[n - 1], 1), 0)
            # An n-gram can't be more frequent than its prefix or suffix, so capping its count
            # removes most Bloom filter false positives.
            counts[n] = np.minimum(counts[n], np.minimum(context_counts, counts[n - 1]))
            weight_per_count = self.settings.trust / (
                context_counts + self.settings.half_trust_count
            )
            probs = (
                weight_per_count * counts[n]
                + (1 - weight_per_count * context_counts) * probs
            )

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(ngrams.owners, np.where(ngrams.places > 0, values, 0))

        return pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_tokens": ngrams.n_tokens,
                "n_known": sum_per_text(exact > 0).astype(np.int64),
                "base_score": sum_per_text(np.log10((exact + 0.5) / self.token_mass)),
                "score": sum_per_text(np.log10(np.minimum(probs, 1))),
            }
        )


def _score_with_broadcast(
    texts: DataFrame, blocks: DataFrame, n_blocks: int, scorer: _Scorer
) -> DataFrame:
    """Broadcast the model shard by shard, materialize the scores, then destroy the broadcasts."""
    sc, shards = texts.sparkSession.sparkContext, []
    for first_block in range(0, n_blocks, _BLOCKS_PER_SHARD):
        block_ids = range(first_block, min(first_block + _BLOCKS_PER_SHARD, n_blocks))
        rows = blocks.where(col("block").between(first_block, block_ids[-1])).collect()
        # Broadcast a plain tuple so workers can deserialize it without this package installed.
        shards.append(sc.broadcast(tuple(_build_shard(rows, block_ids, n_blocks))))

    def lookup(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        estimates = np.zeros(len(keys))
        exact = np.zeros(len(keys), np.int64)
        shard_ids = _assign_blocks(keys, n_blocks) // _BLOCKS_PER_SHARD
        for shard_id, shard in enumerate(shards):
            key_idx = np.flatnonzero(shard_ids == shard_id)
            estimates[key_idx], exact[key_idx] = Shard(*shard.value).lookup(
                keys[key_idx]
            )
        return estimates, exact

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (scorer.scores(docs, lookup) for docs in slice_text_batches(batches))

    try:
        return stored(texts.mapInArrow(score_batches, _SCORES_SCHEMA))
    finally:
        for shard in shards:
            shard.destroy()


def _score_with_shuffle(
    texts: DataFrame, blocks: DataFrame, n_blocks: int, scorer: _Scorer
) -> DataFrame:
    """Shuffle each batch's distinct keys to their blocks, then score it with the returned counts.

    Keys are deduplicated per batch, so frequent n-grams don't cause skew. If the input is much
    larger than the training corpus, requests are salted and each block is replicated per salt
    (``lane``) to spread the load.
    """
    batch_id_col = shiftright(monotonically_increasing_id(), _BATCH_ROW_BITS)
    batched = stored(texts.withColumn("batch", batch_id_col))
    text_bytes = batched.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_salts = max(1, text_bytes // (n_blocks * scorer.settings.block_text_bytes))

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in slice_text_batches(batches, _SLICE_BYTES):
            batch_ids = docs["batch"].to_numpy()
            for batch_id in np.unique(batch_ids):
                ngrams = Ngrams(
                    docs["text"].filter(batch_ids == batch_id), scorer.settings.order
                )
                requests = _partition_by_block(
                    np.sort(pd.unique(ngrams.keys.ravel())), n_blocks
                )
                yield requests.append_column(
                    "batch", pa.array(np.full(len(requests), batch_id))
                )

    def lookup_in_block(
        group_key: tuple[pa.Scalar, ...], requests: pa.Table, block_rows: pa.Table
    ) -> pa.Table:
        block_id = group_key[0].as_py()
        key_lists = requests["keys"].combine_chunks()
        shard = _build_shard(
            block_rows.to_pylist(), range(block_id, block_id + 1), n_blocks
        )
        counts = shard.lookup(_flatten_to_numpy(key_lists).view(np.uint64))
        offsets = np.append(0, np.cumsum(key_lists.value_lengths())).astype(np.int32)
        estimates, exact = (
            pa.ListArray.from_arrays(offsets, values) for values in counts
        )
        return pa.table(
            {
                "batch": requests["batch"],
                "keys": key_lists,
                "estimates": estimates,
                "exact": exact,
            }
        )

    def score_batch(docs: pa.Table, responses: pa.Table) -> pa.Table:
        sorted_keys, first_idx = np.unique(
            _flatten_to_numpy(responses["keys"]).view(np.uint64), return_index=True
        )
        estimates = _flatten_to_numpy(responses["estimates"])
        exact = _flatten_to_numpy(responses["exact"])

        def lookup(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            key_idx = first_idx[np.searchsorted(sorted_keys, keys)]
            return estimates[key_idx], exact[key_idx]

        slices = slice_text_batches(docs.to_batches())
        return pa.Table.from_batches(
            [scorer.scores(doc_slice, lookup) for doc_slice in slices]
        )

    requests_df = batched.mapInArrow(
        build_requests, "block int, keys array<bigint>, batch bigint"
    )
    requests_df = requests_df.withColumn("lane", pmod(xxhash64("batch"), lit(n_salts)))
    salted_blocks = blocks.withColumn(
        "lane", explode(expr(f"sequence(0L, {n_salts - 1}L)"))
    )
    responses_df = (
        requests_df.groupBy("block", "lane")
        .cogroup(salted_blocks.groupBy("block", "lane"))
        .applyInArrow(
            lookup_in_block,
            "batch bigint, keys array<bigint>, estimates array<double>, exact array<bigint>",
        )
    )
    return (
        batched.groupBy("batch")
        .cogroup(responses_df.groupBy("batch"))
        .applyInArrow(score_batch, _SCORES_SCHEMA)
    )


def _assign_blocks(keys: np.ndarray, n_blocks: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)).view(
        np.int64
    )


def _partition_by_block(
    keys: np.ndarray, n_blocks: int, **values: np.ndarray
) -> pa.RecordBatch:
    """Partition sorted ``keys`` and their values into one row per ``block``."""
    block_ids = _assign_blocks(keys, n_blocks)
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
    offsets = np.append(starts, len(keys)).astype(np.int32)
    columns = {"keys": keys.view(np.int64), **values}
    lists = {
        name: pa.ListArray.from_arrays(offsets, column)
        for name, column in columns.items()
    }
    return pa.record_batch({"block": block_ids[starts].astype(np.int32), **lists})


def _build_block(partial_counts: pa.Table, bits_per_entry: int) -> pa.Table:
    keys = _flatten_to_numpy(partial_counts["keys"]).view(np.uint64)
    sort_idx = np.argsort(keys)
    keys = keys[sort_idx]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys = keys[starts]
    counts = np.add.reduceat(
        _flatten_to_numpy(partial_counts["counts"])[sort_idx], starts, dtype="i8"
    )
    is_unigram = keys & _ORDER_MASK == 1
    arrays = (
        build_filter(keys, counts, bits_per_entry),
        keys[is_unigram],
        counts[is_unigram],
    )
    serialized = {name: [array.tobytes()] for name, array in zip(_BLOCK_ARRAYS, arrays)}
    return pa.table(
        {
            "block": partial_counts["block"][:1],
            **serialized,
            "total": [int(counts[is_unigram].sum())],
        }
    )


def _build_shard(rows: Sequence[Mapping], block_ids: range, n_blocks: int) -> Shard:
    """Concatenate serialized blocks into a shard. Blocks with no n-grams get an empty filter."""
    blocks_by_id = {row["block"]: [row[name] for name in _BLOCK_ARRAYS] for row in rows}
    blocks = [
        blocks_by_id.get(block_id, [bytes(8), b"", b""]) for block_id in block_ids
    ]
    bounds = np.cumsum([0, *(len(block[0]) // 8 for block in blocks)])
    filters, tokens, counts = (
        np.frombuffer(b"".join(buffers), "u8") for buffers in zip(*blocks)
    )
    downcast_counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    return Shard(block_ids.start, n_blocks, bounds, filters, tokens, downcast_counts)


def _flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
