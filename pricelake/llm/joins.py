"""Join narrow results back to wide document tables, avoiding a text shuffle where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, lit, struct, to_json, xxhash64

BROADCAST_BYTES = 32 * 1024 * 1024

# Estimated size of a row with a few numeric columns in a broadcast hash table.
NARROW_ROW_BYTES = 96


def broadcast_if_small(
    df: DataFrame,
    row_bytes: Column | int = NARROW_ROW_BYTES,
    limit: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add a broadcast hint if ``row_bytes``, summed over all rows, is at most ``limit``.

    Larger DataFrames fall back to a shuffle join. Pass a materialized DataFrame: Spark splits
    skewed partitions only when there is no aggregate between the shuffle and the join.
    """
    total_bytes = df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(df) if total_bytes <= limit else df


def filter_by_row_keys(
    docs: DataFrame, row_hash: Column, row_keys: DataFrame, how: str
) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the documents that match ``row_keys``.

    The join key is ``doc_id`` plus ``row_hash``, which distinguishes rows with null or duplicate
    ids. All document columns are preserved, regardless of their names.
    """
    join_keys = broadcast_if_small(
        row_keys.select(struct("doc_id", "row_hash").alias("name"))
    )
    doc_key = struct("doc_id", row_hash.alias("row_hash"))
    keyed_docs = docs.select(doc_key.alias("name"), struct("*").alias("row"))
    return keyed_docs.join(join_keys, "name", how).select("row.*")


def whole_row_hash(df: DataFrame) -> Column:
    """Hash all columns and their null flags. Spark can't hash maps or variants, so use JSON."""
    needs_json = any("map<" in dtype or "variant" in dtype for _, dtype in df.dtypes)
    row = struct("*")
    null_flags = array(*(row[name].isNull() for name in df.columns))
    return xxhash64(null_flags, to_json(row) if needs_json else row)
