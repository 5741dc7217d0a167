"""Mix sources to target weights by upsampling and downsampling whole documents.

Upsampling a source by 1.3 includes every document once, plus an extra copy with probability 0.3.
Independent Bernoulli draws would only meet the target in expectation. Pivotal sampling
(Deville and Tillé, 1998) instead randomly transfers expected word counts between two undecided
documents until one is selected or rejected, preserving both the inclusion probabilities and the
source's total. The remaining undecided documents are combined in a tree reduction with a small
fan-in, so a dominant source is spread over many tasks. Duplicate rows are first resolved
arithmetically from their count, leaving at most one undecided unit per group.

Only built-in Spark functions are used, and all randomness comes from hashes.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pricelake.llm.joins import broadcast_if_small, whole_row_hash
from pricelake.llm.words import WORD_PATTERN
from pricelake.operators.copies import count_duplicates, replicate_rows
from pricelake.operators.running import (
    agg_preceding,
    with_balanced_slices,
    with_running_aggregates,
)
from pricelake.session import stored

# Reduction tree nodes have up to 64 children, and leaves hold at most 64 documents on average.
_FAN_IN_BITS = 6
_SLICE_BITS = 12

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. The ``None`` key matches the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(n), float(w)) for n, w in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        order_cols = ["unnamed", "source"]
        sliced = with_balanced_slices(
            sources.withColumn("unnamed", isnull("source")), [], order_cols
        )
        ranked = with_running_aggregates(
            sliced, [], order_cols, col("slice_no"), place=agg_preceding(F.sum, lit(1))
        )
        weight = lit([float(value) for value in weights])[
            zeroifnull("place") % len(weights)
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class MixSettings:
    """Target ``budget`` times the corpus word count, upsampling by at most ``max_repeats``."""

    weights: Weights
    budget: float = 1.0
    max_repeats: int = 2
    seed: int = 0

    def lot(self) -> Column:
        """Return the seeded hash used as a document's sampling key within its source."""
        return xxhash64(lit(self.seed), "doc_id", "text", isnull("source"), "source")


def plan_mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute the number of ``copies`` of each row to include in the mix.

    Returns ``doc_id``, ``source``, ``lot`` (sampling key), ``size`` (word count), ``source_size``,
    the source's ``target``, ``copies`` and ``taken`` (total words across those copies). Each
    source's sampled word count is within half a document of its target. The result is
    deterministic regardless of input partitioning.

    Null is treated as a separate source. Null or blank texts have size 0 and get no copies. Rows
    with null or duplicate ids are sampled individually, so copy counts of identical rows may differ
    by one. Other columns are ignored, and empty input yields no rows.
    """
    copies = col("each") + (col("copy_no") <= col("extras")).cast("int")
    return replicate_rows(_compute_copy_counts(docs, settings), "rows").select(
        *("doc_id", "source", "lot", "size", "source_size", "target"),
        copies.cast("int").alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def mix_sources(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Resample rows using the copy counts from `plan_mix`, preserving all columns."""
    base_copies = col("each")
    extra_copies = col("extras")
    n_rows = col("rows")
    is_uneven = zeroifnull(extra_copies % n_rows) > 0
    copies = coalesce(base_copies + floor(extra_copies / n_rows), lit(1)).cast("int")
    resampled_groups = stored(
        _compute_copy_counts(docs, settings)
        .filter(is_uneven | (copies != 1))
        .select(
            struct("doc_id", "lot").alias("name"), base_copies, extra_copies, n_rows
        )
    )
    join_key = struct("doc_id", settings.lot().alias("lot")).alias("name")
    keyed_docs = docs.select(
        join_key, struct("*").alias("row"), whole_row_hash(docs).alias("row_hash")
    )
    joined = keyed_docs.join(broadcast_if_small(resampled_groups), "name", "left")
    repeats = explode(array_repeat(lit(True), copies))
    sampled = joined.filter(~is_uneven).select("row", repeats).select("row")
    if not (uneven_groups := resampled_groups.filter(is_uneven)).isEmpty():
        sampled = sampled.union(
            _replicate_uneven_groups(
                keyed_docs.join(broadcast_if_small(uneven_groups), "name")
            )
        )
    return sampled.select("row.*")


def _compute_copy_counts(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute copy counts for each group of rows with the same id, text and source.

    ``rows`` is the group size, ``each`` the base number of copies per row, and ``extras`` the
    number of rows that get one additional copy.
    """
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("bigint")
    doc_sizes = docs.select(
        "doc_id", "source", settings.lot().alias("lot"), word_count.alias("size")
    )
    groups = stored(count_duplicates(doc_sizes, doc_sizes.columns, "rows"))
    source_size = F.sum(col("rows") * col("size")).alias("source_size")
    sources = stored(
        groups.groupBy("source").agg(count("*").alias("groups"), source_size)
    )
    max_groups = sources.agg(F.max("groups")).first()[0] or 0

    targets = compute_source_targets(sources, settings).withColumnRenamed(
        "source", "name"
    )
    targets = broadcast_if_small(targets, 128 + 2 * zeroifnull(octet_length("name")))
    joined = groups.join(targets, col("source").eqNullSafe(col("name"))).drop("name")
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    expected_extras = col("rows") * (rate % 1)

    undecided = joined.withColumn("chance", expected_extras % 1).filter(
        col("chance") > 0
    )
    selected = stored(pivotal_sample(undecided, max_groups).distinct()).withColumn(
        "won", lit(1)
    )
    return joined.join(selected, "lot", "left").withColumns(
        {"each": floor(rate), "extras": floor(expected_extras) + zeroifnull("won")}
    )


def _replicate_uneven_groups(group_rows: DataFrame) -> DataFrame:
    """Replicate each ``row``, adding one copy for the first ``extras`` per group in hash order.

    Exact duplicates are collapsed into one row with a count, and distinct rows are ranked in
    hash-range slices.
    """
    duplicate_count = col("alike")
    distinct_rows = group_rows.groupBy("name", "row_hash", "each", "extras").agg(
        count("*").alias("alike"), any_value("row").alias("row")
    )
    ranked = with_running_aggregates(
        stored(distinct_rows),
        keys=["name"],
        order=["row_hash"],
        slices=shiftright("row_hash", 64 - _SLICE_BITS),
        before=agg_preceding(F.sum, duplicate_count),
    )
    remaining_extras = greatest(col("extras") - zeroifnull("before"), lit(0))
    copies = duplicate_count * col("each") + least(remaining_extras, duplicate_count)
    sampled = ranked.select("row", copies.alias("copies")).filter(col("copies") > 0)
    return replicate_rows(sampled, "copies").select("row")


def compute_source_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute the ``target`` word count for each row of ``source`` and ``source_size``.

    Uses water-filling: words are allocated in proportion to weight, up to each source's cap. The
    excess from capped sources is redistributed until no further source reaches its cap. Each
    iteration is a single aggregation with exact sums, so this scales to any number of sources.
    """
    weight = col("weight")
    size = col("source_size")
    weighted = stored(
        settings.weights(sources).withColumn("weight", greatest(weight, lit(0.0)))
    )
    cap = size * float(settings.max_repeats)
    level, prev_level = 0.0, -1.0
    while level > prev_level:
        prev_level = level
        is_capped = weight * level >= cap
        total_words, capped_words, uncapped_weight = weighted.agg(
            F.sum(size),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        if uncapped_weight:
            level = (
                settings.budget * total_words - settings.max_repeats * capped_words
            ) / float(uncapped_weight)
    return weighted.select(
        "source", size, least(cap, weight * prev_level).alias("target")
    )


def pivotal_sample(units: DataFrame, max_units: int) -> DataFrame:
    """Sample units with inclusion probability ``chance`` and return their ``lot`` keys.

    Each unit has a ``source``, a unique random ``lot`` and a positive ``size``. No source may have
    more than ``max_units`` units. Each source's last undecided unit has its probability rounded to
    0 or 1, so the total sampled size differs from its expectation by at most half that unit's size.
    """
    depth = max(1, -(-max_units.bit_length() // _FAN_IN_BITS))
    size = col("size").cast("double")
    leaf = pmod("lot", lit(2 ** (_FAN_IN_BITS * (depth - 1))))
    unit = _build_sampling_unit(col("lot"), size, size * col("chance"))
    level = units.select("source", leaf.alias("node"), unit.alias("unit"))
    selected = units.select("lot").limit(0)
    for _ in range(depth):
        sorted_units = sort_array(collect_list("unit")).alias("units")
        nodes = level.groupBy("source", "node").agg(sorted_units)
        results = stored(
            nodes.select("source", "node", _pivotal_reduce(col("units")).alias("end"))
        )
        selected = selected.union(results.select(explode("end.drawn")))
        parent = shiftright("node", _FAN_IN_BITS).alias("node")
        level = results.select("source", parent, col("end.survivor").alias("unit"))
    return selected.union(level.filter("2 * unit.mass >= unit.size").select("unit.lot"))


def _build_sampling_unit(sampling_key: Column, size: Column, mass: Column) -> Column:
    """Build an undecided unit, where ``mass`` is size times current inclusion probability."""
    return struct(sampling_key.alias("lot"), size.alias("size"), mass.alias("mass"))


def _build_sampling_state(undecided_unit: Column, selected_keys: Column) -> Column:
    schema = "struct<survivor: struct<lot: bigint, size: double, mass: double>, drawn: array<bigint>>"
    return struct(undecided_unit, selected_keys).cast(schema)


def _pivotal_reduce(units: Column) -> Column:
    """Reduce an array of units to one undecided unit and the keys of the selected units."""
    return aggregate(
        F.slice(units, 2, F.size(units)),
        _build_sampling_state(units[0], array()),
        _pivotal_step,
    )


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """Randomly move as much mass as fits to one of two units, preserving each expected mass."""
    current = state["survivor"]
    total_mass = current["mass"] + challenger["mass"]
    max_mass = least(total_mass, current["size"])
    min_mass = total_mass - least(total_mass, challenger["size"])
    uniform_draw = (
        shiftrightunsigned(xxhash64(current["lot"], challenger["lot"]), 11) / 2.0**53
    )

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        remainder = _build_sampling_unit(
            donor["lot"], donor["size"], total_mass - recipient["size"]
        )
        selected_state = _build_sampling_state(
            remainder, array_append(state["drawn"], recipient["lot"])
        )
        merged_state = _build_sampling_state(
            _build_sampling_unit(recipient["lot"], recipient["size"], total_mass),
            state["drawn"],
        )
        return when(total_mass >= recipient["size"], selected_state).otherwise(
            merged_state
        )

    current_is_recipient = (
        uniform_draw * (max_mass - min_mass) < current["mass"] - min_mass
    )
    return when(current_is_recipient, transfer_mass(current, challenger)).otherwise(
        transfer_mass(challenger, current)
    )
