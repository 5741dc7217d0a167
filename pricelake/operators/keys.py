"""Compare incoming rows with stored rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from pricelake.schemas import DAILY_KEY

# Maximum number of 8-byte key hashes to broadcast to the executors.
MAX_BROADCAST_KEYS = 2_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    This join reshuffles both sides, so Spark can split a skewed key even if one side is an
    aggregate on the same keys. It would not do so for a plain equi-join.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def prune_to_candidates(
    stored_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Prune a large table to a superset of the rows that share a key with ``incoming_df``.

    ``time_column`` is one of the keys and is filtered to its incoming range. For a date column,
    this enables data skipping on file statistics, which unlike partition pruning is also correct
    for rows in the wrong year partition. If the incoming row count is small, the scan is filtered
    by key hash too, so a small load never shuffles the table. This triggers an action on
    ``incoming_df``, so callers should cache it.
    """
    incoming_count, min_time, max_time = incoming_df.agg(
        count("*"), F.min(time_column).cast("string"), F.max(time_column).cast("string")
    ).first()
    dtype = stored_df.schema[time_column].dataType
    in_range_df = stored_df.filter(
        col(time_column).between(lit(min_time).cast(dtype), lit(max_time).cast(dtype))
    )
    return prefilter_by_key_hash(in_range_df, incoming_df, keys, incoming_count)


def prefilter_by_key_hash(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    incoming_count: int,
) -> DataFrame:
    """Semi-join ``stored_df`` to the incoming key hashes, unless they are too many to broadcast."""
    if incoming_count > MAX_BROADCAST_KEYS:
        return stored_df
    hashes_df = incoming_df.select(xxhash64(*keys).alias("key_hash"))
    return stored_df.join(
        broadcast(hashes_df), xxhash64(*keys) == col("key_hash"), "left_semi"
    )


def filter_new_records(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    nulls_match: bool = True,
) -> DataFrame:
    """Keep the incoming rows whose key is not in ``stored_df``, preserving duplicates."""
    stored_keys_df = stored_df.select(*keys).distinct()
    join_keys_df = stored_keys_df if nulls_match else stored_keys_df.dropna()
    return join_null_safe(incoming_df, join_keys_df, keys, "left_anti")


def keep_first_delivery_per_new_key(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """For each new key, keep all of its rows from the first delivery that contains it.

    This is equivalent to loading the deliveries sequentially in ``order``, but processes them
    together. The first delivery is found by aggregation, so a skewed key is not a bottleneck.
    """
    arrivals_df = incoming_df.withColumn("arrival", struct(*order))
    first_arrivals_df = (
        arrivals_df.select(*keys, "arrival")
        .unionByName(stored_df.select(*keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.min("arrival").alias("arrival"),
            bool_or(isnull("arrival")).alias("stored"),
        )
        .filter(~col("stored"))
    )
    return join_null_safe(
        arrivals_df, first_arrivals_df, [*keys, "arrival"], "left_semi"
    ).drop("arrival")


def compare_with_stored(closes_df: DataFrame, daily: DataFrame) -> DataFrame:
    """Join each incoming close's ``new_price`` to every ``stored_price`` with the same key.

    ``outcome`` is ``new``, ``same`` or ``different``; an insert-only load ignores the last two.
    Spark can split skewed partitions on only one side of an outer join, so this unions an inner
    join with the new rows instead.
    """
    incoming_df = closes_df.withColumnRenamed("close_price", "new_price")
    stored_df = daily.select(*DAILY_KEY, col("close_price").alias("stored_price"))
    outcome = when(col("new_price") == col("stored_price"), "same").otherwise(
        "different"
    )
    matched_df = join_null_safe(incoming_df, stored_df, DAILY_KEY).withColumn(
        "outcome", outcome
    )
    new_df = filter_new_records(incoming_df, stored_df, DAILY_KEY).withColumn(
        "outcome", lit("new")
    )
    return matched_df.unionByName(new_df, allowMissingColumns=True)
