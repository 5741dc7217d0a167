"""Detect benchmark contamination in training documents, tolerating token substitutions.

A spaced seed hashes only the tokens selected by a fixed mask, so a substitution at an ignored
position leaves the hash unchanged (Ma, Tromp and Li, 2002). A family of masks can be lossless:
wherever the allowed substitutions fall in a window, at least one mask avoids them all
(Kucherov, Noé and Roytberg, 2005). Matching seeds produce candidate alignments between a
document and a benchmark item, which are then verified token by token.

Only built-in Spark functions are used. Tokens are lowercased runs of letters and digits, so
matching ignores case, punctuation and whitespace.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    array_remove,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    isnotnull,
    least,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pricelake.functions.binding import let
from pricelake.llm.joins import BROADCAST_BYTES, NARROW_ROW_BYTES, broadcast_if_small
from pricelake.session import stored

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_OVERLAPS_TYPE = (
    "array<struct<item_id: bigint, first_token: int, item_token: int, n_tokens: int, "
    "n_matching: int>>"
)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks and thresholds for overlap detection.

    An overlap is ``window`` aligned tokens with at most ``substitutions`` mismatches. In a mask,
    ``#`` marks a hashed token and ``-`` an ignored one. Masks that could miss an overlap raise
    ``ValueError``. Items shorter than the window must match exactly and in full. Items with fewer
    than ``min_tokens`` tokens are ignored, as they are too short to indicate contamination.
    """

    masks: tuple[str, ...] = ("####-##", "###-#--##")
    window: int = 13
    substitutions: int = 2
    min_tokens: int = 8

    def __post_init__(self) -> None:
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"the masks miss overlaps with substitutions at {replaced}"
                )
        if min(map(len, self.masks)) > self.min_tokens:
            raise ValueError(f"no mask fits an item of {self.min_tokens} tokens")


def with_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``overlaps``, the verified alignments of each row's text with ``benchmark`` items.

    Each overlap contains the ``item_id``, its zero-based start position in the document
    (``first_token``) and in the item (``item_token``), its length (``n_tokens``) and the number of
    matching tokens (``n_matching``). It spans the first through the last matching window.

    Null or blank texts on either side never match. Rows with null or duplicate ids are checked
    independently, and benchmark items are deduplicated. All input columns are preserved, except
    that an existing ``overlaps`` is replaced. An empty benchmark yields empty arrays, and empty
    ``docs`` yields no rows.
    """
    items = stored(
        benchmark.select(
            col("item_id").cast("bigint"), tokenize(col("text")).alias("tokens")
        )
        .filter(size("tokens") >= seeds.min_tokens)
        .distinct()
        .withColumn("item_key", xxhash64("tokens"))
    )
    candidates = stored(_find_candidate_alignments(docs, items, seeds, broadcast_bytes))
    candidates = broadcast_if_small(candidates, col("size"), broadcast_bytes)

    keyed_docs = docs.select(
        xxhash64("text").alias("text_key"), struct("*").alias("row")
    )
    verified = let(
        tokenize(col("row.text")), lambda tokens: _verify_alignments(tokens, seeds)
    )
    overlaps = (
        when(isnotnull("alignments"), verified).otherwise(array()).cast(_OVERLAPS_TYPE)
    )
    return keyed_docs.join(candidates, "text_key", "left").select(
        *(
            col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() != "overlaps"
        ),
        overlaps.alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop rows for which `with_overlaps` finds a benchmark overlap, preserving all columns."""
    checked = with_overlaps(
        docs.select("text", struct("*").alias("doc")), benchmark, seeds
    )
    return checked.filter(size("overlaps") == 0).select("doc.*")


def tokenize(text: Column) -> Column:
    """Split text into lowercased runs of letters and digits."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def _compute_seed_hashes(df: DataFrame, key_col: str, seeds: SpacedSeeds) -> DataFrame:
    """Return ``key_col``, ``place`` and ``seed`` for every mask at every position in ``tokens``."""
    tokens, pos = col("tokens"), col("place")
    hashes = [
        when(
            pos + len(mask) <= size(tokens),
            xxhash64(
                lit(mask_idx), *(get(tokens, pos + i) for i in _mask_offsets(mask))
            ),
        )
        for mask_idx, mask in enumerate(seeds.masks)
    ]
    positions = df.select(
        key_col, tokens, posexplode_outer(tokens).alias("place", "token")
    )
    seed_hashes = positions.select(key_col, pos, explode(array(*hashes)).alias("seed"))
    return seed_hashes.filter(isnotnull("seed"))


def _find_candidate_alignments(
    docs: DataFrame, items: DataFrame, seeds: SpacedSeeds, broadcast_bytes: int
) -> DataFrame:
    """Return candidate ``alignments`` per distinct text, with their estimated ``size`` in bytes.

    Each item appears once per text, with all its ``shifts`` (document position minus item
    position), even if the text repeats a matching phrase. The join keys are hashes, but a
    collision only adds a candidate that later fails verification.
    """
    item_seeds = _compute_seed_hashes(items, "item_key", seeds).withColumnRenamed(
        "place", "item_place"
    )
    item_seeds = broadcast_if_small(
        stored(item_seeds.distinct()), limit=broadcast_bytes
    )
    texts = docs.select(
        xxhash64("text").alias("text_key"), tokenize(col("text")).alias("tokens")
    )
    hits = (
        _compute_seed_hashes(texts, "text_key", seeds)
        .join(item_seeds, "seed")
        .groupBy("text_key", "item_key")
        .agg(collect_set(col("place") - col("item_place")).alias("shifts"))
    )
    item_bytes = (
        NARROW_ROW_BYTES + 16 * size("tokens") + octet_length(array_join("tokens", ""))
    )
    return (
        hits.join(broadcast_if_small(items, item_bytes, broadcast_bytes), "item_key")
        .groupBy("text_key")
        .agg(
            collect_list(struct("item_id", "shifts", "tokens")).alias("alignments"),
            F.sum(item_bytes + 4 * size("shifts")).alias("size"),
        )
    )


def _verify_alignments(tokens: Column, seeds: SpacedSeeds) -> Column:
    def find_overlaps(alignment: Column) -> Column:
        overlaps = transform(
            alignment["shifts"],
            lambda shift: _compute_overlap(tokens, alignment, shift, seeds),
        )
        return F.filter(overlaps, lambda overlap: overlap.isNotNull())

    return sort_array(flatten(transform("alignments", find_overlaps)))


def _compute_overlap(
    tokens: Column, alignment: Column, shift: Column, seeds: SpacedSeeds
) -> Column:
    """Return an item's overlap with the document at ``shift``, or null if no window matches."""
    item_tokens = alignment["tokens"]
    width = least(size(item_tokens), lit(seeds.window))
    min_matches = when(width < seeds.window, width).otherwise(
        seeds.window - seeds.substitutions
    )

    def count_matches(matches: Column, start: Column, length: Column) -> Column:
        return size(array_remove(F.slice(matches, start + 1, length), False))

    def find_window_starts(matches: Column) -> Column:
        return F.filter(
            sequence(lit(0), size(item_tokens) - width),
            lambda start: (start + shift).between(0, size(tokens) - width)
            & (count_matches(matches, start, width) >= min_matches),
        )

    def build_overlap(matches: Column, starts: Column) -> Column:
        start = array_min(starts)
        length = array_max(starts) + width - start
        fields = (
            alignment["item_id"],
            start + shift,
            start,
            length,
            count_matches(matches, start, length),
        )
        return when(size(starts) > 0, struct(*fields))

    token_matches = transform(
        item_tokens, lambda token, pos: token.eqNullSafe(get(tokens, pos + shift))
    )
    return let(
        token_matches,
        lambda matches: let(
            find_window_starts(matches), lambda starts: build_overlap(matches, starts)
        ),
    )
