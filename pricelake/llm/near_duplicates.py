"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Compute a sketch of each text once, and deduplicate identical shingle sets into one *node*.
2. LSH banding puts similar nodes in the same bucket. Buckets with the same minimum node merge into
   a *candidate group* (``crowd``), so nodes that share many buckets are compared only once.
3. Split each candidate group into blocks of bounded size. A task compares the full sets of a block
   exactly, and emits one edge per node instead of all pairs. This resolves single-block groups.
4. In larger groups, assign each node to two small tiles, which connects near duplicates in linear
   time. Only nodes that remain outside the group's largest component, and that share enough
   shingles with other components to reach the threshold, are then compared with every block.

Bucket sizes are not capped, and every edge is verified on the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pricelake.llm.joins import broadcast_if_small, filter_by_row_keys
from pricelake.llm.set_overlap import intersection_sizes
from pricelake.llm.sketches import band_hashes, bands_needed, sketch_sets
from pricelake.llm.words import TokenizedTexts, mix64, slice_text_batches
from pricelake.operators.components import (
    find_connected_components,
    find_local_components,
)
from pricelake.session import stored

_TILES_PER_BLOCK = 4


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for near-duplicate detection.

    Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent`` percent, after ASCII lowercasing. The number of LSH bands, each of
    ``band_bins`` bins, is chosen to give a false negative rate of ``miss_rate`` at the threshold.
    A task compares about ``block_nodes`` sets or ``block_shingles`` shingles with as many others;
    these two settings affect the execution plan but not the result.
    """

    shingle_words: int = 5
    percent: int = 80
    band_bins: int = 5
    miss_rate: float = 1e-6
    block_nodes: int = 500
    block_shingles: int = 400_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingle_words must be positive and percent from 1 to 100")

    @property
    def bands(self) -> int:
        """The number of LSH bands, which is also the number of buckets per node."""
        return bands_needed(self.percent / 100, self.band_bins, self.miss_rate)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    it equals ``doc_id``. A text with fewer words than a shingle is a single shingle. A null or
    blank text has no shingles and matches nothing. Rows are matched on text only, so a duplicate
    id doesn't connect them, and a null id is kept only if its component has no other ids. Other
    columns are ignored, and empty input returns no rows.
    """
    component_id = col("keeper.doc_id")
    return _assign_representatives(docs, similarity).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one row per component, with all its columns, even if rows are identical."""
    duplicate_keys = stored(
        _assign_representatives(docs, similarity)
        .filter(col("n_shingles") > 0)
        .groupBy("doc_id", "row_hash", (col("keeper") == _row_key()).alias("kept"))
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    unique_docs = filter_by_row_keys(docs, _row_hash(), duplicate_keys, "left_anti")
    if duplicate_keys.filter("kept").isEmpty():
        return unique_docs
    exact_duplicates = filter_by_row_keys(
        docs, _row_hash(), duplicate_keys.filter("kept"), "left_semi"
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))


def _row_hash() -> Column:
    return xxhash64("text")


def _row_key() -> Column:
    """Build a row key struct that sorts by id, with nulls last."""
    return struct(isnull("doc_id").alias("no_id"), "doc_id", "row_hash")


def _assign_representatives(
    docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``doc_id``, ``row_hash``, ``n_shingles`` and the component's smallest row key."""
    texts = docs.select(
        col("doc_id").cast("bigint"), _row_hash().alias("row_hash"), "text"
    )
    sketches = stored(_compute_sketches(texts, similarity))
    nodes = stored(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("set_key", "n_shingles")
        .agg(F.min(_row_key()).alias("name"), any_value("buckets").alias("buckets"))
        .withColumn("node", monotonically_increasing_id())
    )
    roots = _find_connected_components(nodes, texts, similarity)
    components = stored(_with_root(nodes, roots).select("set_key", "name", "root"))
    representatives = stored(
        components.groupBy("root").agg(F.min("name").alias("keeper"))
    )
    representatives_by_set = components.join(representatives, "root").select(
        "set_key", "keeper"
    )
    return sketches.join(representatives_by_set, "set_key", "left").select(
        "doc_id",
        "row_hash",
        "n_shingles",
        coalesce("keeper", _row_key()).alias("keeper"),
    )


def _compute_sketches(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, a 128-bit ``set_key`` and the LSH ``buckets``."""
    bands = similarity.bands
    band_bins = similarity.band_bins
    width = similarity.shingle_words

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = TokenizedTexts(batch["text"], lower=True)
            text_indices, _, hashes = words.shingle_sets(width)
            set_keys = np.zeros((2, len(batch)), np.uint64)
            np.add.at(set_keys[0], text_indices, hashes)
            np.add.at(set_keys[1], text_indices, mix64(hashes))
            sketches = sketch_sets(text_indices, hashes, len(batch), bands * band_bins)
            buckets = band_hashes(sketches, band_bins).view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_hash": batch["row_hash"],
                    "n_shingles": words.per_text(text_indices),
                    "set_key": pa.array(
                        [key.tobytes() for key in set_keys.T], pa.binary()
                    ),
                    "buckets": pa.array(list(buckets), pa.list_(pa.int64())),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, row_hash bigint, n_shingles bigint, set_key binary, buckets array<bigint>",
    )


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component."""
    members = stored(_find_bucket_members(nodes))
    candidate_nodes = nodes.join(members, "node", "left_semi").select("node", "name")
    node_texts = stored(
        texts.select(_row_key().alias("name"), "text")
        .join(broadcast_if_small(stored(candidate_nodes)), "name")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    members = members.join(_block_counts(members, similarity, "blocks"), "crowd")
    # In large candidate groups this pass only builds initial components, so small tiles suffice.
    num_tiles = when(col("blocks") > 1, _TILES_PER_BLOCK * col("blocks")).otherwise(1)
    singletons = members.withColumns({"root": col("node"), "tiles": num_tiles})
    tile = explode(
        array_distinct(array(_assign_block(0, "tiles"), _assign_block(1, "tiles")))
    )
    initial_tiles = _tile_side(singletons, tile, left=True, right=True)
    roots = find_connected_components(_links(initial_tiles, node_texts, similarity))

    unresolved = members.filter(col("blocks") > 1)
    if unresolved.isEmpty():
        return roots
    cross_tiles = stored(
        _build_cross_group_tiles(
            stored(_with_root(unresolved, roots)), node_texts, similarity
        )
    )
    if cross_tiles.isEmpty():
        return roots
    merged_roots = find_connected_components(
        _links(cross_tiles, node_texts, similarity)
    )
    remapped = roots.join(
        broadcast_if_small(merged_roots.toDF("root", "new_root")), "root", "left"
    )
    return remapped.select("node", coalesce("new_root", "root").alias("root")).union(
        merged_roots
    )


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(broadcast_if_small(roots), "node", "left")
    return joined.withColumn("root", coalesce("root", "node"))


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``crowd``, ``node`` and ``n_shingles`` for the nodes that share a bucket."""
    entries = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("crowd"), count("*").alias("n")
    )
    shared_buckets = stored(buckets.filter(col("n") > 1).select("bucket", "crowd"))
    return (
        entries.join(broadcast_if_small(shared_buckets), "bucket")
        .drop("bucket")
        .distinct()
    )


def _block_counts(
    members: DataFrame, similarity: SimilaritySettings, name: str
) -> DataFrame:
    """Return the number of blocks that each candidate group needs, in column ``name``."""
    fractional_blocks = greatest(
        count("*") / similarity.block_nodes,
        F.sum("n_shingles") / similarity.block_shingles,
    )
    num_blocks = least(ceil(fractional_blocks), count("*")).alias(name)
    return broadcast_if_small(stored(members.groupBy("crowd").agg(num_blocks)))


def _assign_block(seed: int, count_col: str = "blocks") -> Column:
    return pmod(xxhash64(lit(seed), "crowd", "node"), col(count_col))


def _tile_side(members: DataFrame, tile: Column, left: bool, right: bool) -> DataFrame:
    side_flags = {"left": lit(left), "right": lit(right)}
    return members.select("crowd", "node", "root", tile.alias("tile")).withColumns(
        side_flags
    )


def _build_cross_group_tiles(
    members: DataFrame, node_texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Pair each block of residual nodes with every block of the same candidate group.

    Residual nodes are those outside the group's largest component. The cost is linear if they fit
    in one block. Otherwise, the group is first pruned to the nodes that could still be linked.
    """
    component_sizes = members.groupBy("crowd", "root").count()
    largest = component_sizes.groupBy("crowd").agg(
        F.max(struct("count", "root"))["root"].alias("main")
    )
    members = members.drop("blocks").join(broadcast_if_small(stored(largest)), "crowd")
    is_residual = col("root") != col("main")
    residual_blocks = _block_counts(
        members.filter(is_residual), similarity, "stray_blocks"
    )
    if not (oversized := residual_blocks.filter("stray_blocks > 1")).isEmpty():
        candidates = members.join(oversized, "crowd", "left_semi")
        linkable = candidates.join(
            _filter_linkable_nodes(candidates, node_texts, similarity),
            "node",
            "left_semi",
        )
        members = stored(
            members.join(oversized, "crowd", "left_anti").unionByName(linkable)
        )
        residual_blocks = _block_counts(
            members.filter(is_residual), similarity, "stray_blocks"
        )
    with_counts = members.join(_block_counts(members, similarity, "blocks"), "crowd")
    with_counts = with_counts.join(residual_blocks, "crowd")

    def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
        return df.withColumn("other", explode(sequence(lit(0), col(count_col) - 1)))

    num_blocks = col("blocks")
    other_block = col("other")
    residual_nodes = replicate_rows(with_counts.filter(is_residual), "blocks")
    all_nodes = replicate_rows(with_counts, "stray_blocks")
    left = _tile_side(
        residual_nodes,
        _assign_block(0, "stray_blocks") * num_blocks + other_block,
        left=True,
        right=False,
    )
    return left.union(
        _tile_side(
            all_nodes,
            other_block * num_blocks + _assign_block(0),
            left=False,
            right=True,
        )
    )


def _filter_linkable_nodes(
    members: DataFrame, node_texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the nodes that share enough shingles with other components to reach the threshold.

    This exact bound prunes documents that are candidates only because they quote the same passage.
    """
    width = similarity.shingle_words

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            text_indices, _, hashes = TokenizedTexts(
                batch["text"], lower=True
            ).shingle_sets(width)
            node_rows = batch.select(["node", "root"]).take(text_indices)
            yield node_rows.append_column("shingle", pa.array(hashes.view(np.int64)))

    nodes = members.select("node", "root", "n_shingles").distinct()
    node_shingles = stored(
        nodes.join(node_texts, "node").mapInArrow(
            explode_shingles, "node bigint, root bigint, shingle bigint"
        )
    )
    shingle_stats = node_shingles.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("several")
    )
    shared_shingles = broadcast_if_small(
        stored(shingle_stats.filter("several").select("shingle"))
    )
    counts = (
        node_shingles.join(shared_shingles, "shingle", "left_semi")
        .groupBy("node")
        .count()
    )
    meets_threshold = 100 * col("count") >= similarity.percent * col("n_shingles")
    return nodes.join(counts, "node").filter(meets_threshold).select("node")


def _links(
    tiles: DataFrame, node_texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compare each tile's ``left`` and ``right`` nodes, and return edges between matched roots."""
    width = similarity.shingle_words
    percent = similarity.percent

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        words = TokenizedTexts(tile["text"], lower=True)
        shingles = words.shingle_sets(width)
        sizes = words.per_text(shingles.owners)
        left = tile["left"].to_numpy()
        right = tile["right"].to_numpy()
        overlap = intersection_sizes(shingles, left, right)
        i, j = np.nonzero(
            100 * overlap >= percent * (sizes[left, None] + sizes[right] - overlap)
        )
        roots, root_indices = np.unique(tile["root"].to_numpy(), return_inverse=True)
        min_roots = roots[
            find_local_components(
                len(roots), root_indices[left][i], root_indices[right][j]
            )
        ]
        return pa.table({"node": roots, "other": min_roots}).filter(roots != min_roots)

    grouped = tiles.join(node_texts, "node").groupBy("crowd", "tile")
    return grouped.applyInArrow(find_tile_edges, "node bigint, other bigint")
