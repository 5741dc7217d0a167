"""Aggregate duplicate rows into counts, and expand counts back into rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

COPIES_PER_CHUNK = 100_000


def count_duplicates(
    df: DataFrame, columns: Sequence[str], count_column: str = "copies"
) -> DataFrame:
    """Return the row count for each distinct combination of ``columns``."""
    return df.groupBy(*columns).agg(count("*").alias(count_column))


def replicate_rows(
    df: DataFrame, count_column: str, chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_column`` times (must be at least 1), adding a 1-based ``copy_no``.

    Rows with more than ``chunk_size`` copies are first split into chunks and repartitioned across
    tasks.
    """
    num_copies = col(count_column)
    chunk_start = col("copy_no")
    unchunked_df = df.filter(num_copies <= chunk_size).withColumn(
        "copy_no", lit(1).cast("bigint")
    )
    chunked_df = (
        df.filter(num_copies > chunk_size)
        .withColumn("copy_no", explode(sequence(lit(1), num_copies, lit(chunk_size))))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "copy_no", count_column
        )
    )
    copy_numbers = sequence(
        chunk_start, least(chunk_start + chunk_size - 1, num_copies)
    )
    return unchunked_df.unionByName(chunked_df).withColumn(
        "copy_no", explode(copy_numbers)
    )
