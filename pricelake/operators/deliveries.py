"""Batch-level validation and per-delivery load metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when

from pricelake.operators.copies import count_duplicates
from pricelake.operators.reports import FAILED, LOADED, load_status, quality_counts


def validate_batches(typed_df: DataFrame) -> DataFrame:
    """Return one row per ``batch_id``: ``failed`` if it has any invalid row, else ``loaded``."""
    batches_df = typed_df.groupBy("batch_id").agg(
        F.max("received_at").alias("received_at"),
        count("*").alias("ingested"),
        F.min(when(isnotnull("fault"), col("line_no"))).alias("first_bad_line"),
    )
    status = when(isnull("first_bad_line"), LOADED).otherwise(FAILED)
    return batches_df.withColumn("status", status)


def filter_accepted_batches(
    typed_df: DataFrame, batch_status_df: DataFrame
) -> DataFrame:
    """Drop the rows of batches that `validate_batches` marked as failed."""
    return typed_df.join(
        batch_status_df.filter(col("status") == FAILED), "batch_id", "left_anti"
    )


def delivery_counts(typed_df: DataFrame, delivery_keys: Sequence[str]) -> DataFrame:
    """Count each delivery's rows: ``ingested``, ``bad_price``, ``bad_time`` and ``valid``."""
    valid_count = count_if(isnull("fault")).alias("valid")
    return typed_df.groupBy(*delivery_keys).agg(*quality_counts(), valid_count)


def with_appended_counts(
    deliveries_df: DataFrame, appended_df: DataFrame, delivery_keys: Sequence[str]
) -> DataFrame:
    """Add ``records_appended``, each delivery's row count in ``appended_df``."""
    counts_df = count_duplicates(appended_df, delivery_keys, "records_appended")
    return deliveries_df.join(counts_df, list(delivery_keys), "left").fillna(
        0, ["records_appended"]
    )


def daily_report(
    typed_df: DataFrame, appended_df: DataFrame, delivery_keys: Sequence[str]
) -> DataFrame:
    """Return load metrics for each delivery of closes.

    Valid rows that were not appended count as ``already_present``.
    """
    counts_df = with_appended_counts(
        delivery_counts(typed_df, delivery_keys), appended_df, delivery_keys
    )
    return counts_df.select(
        *delivery_keys,
        "ingested",
        "bad_price",
        "bad_time",
        (col("valid") - col("records_appended")).alias("already_present"),
        "records_appended",
        load_status().alias("status"),
    )


def tick_report(
    typed_df: DataFrame,
    delivery_keys: Sequence[str],
    expected_df: DataFrame | None = None,
) -> DataFrame:
    """Return load metrics for each delivery of ticks.

    If ``expected_df`` is given, report on the deliveries it lists, with zero counts for empty ones.
    """
    counts_df = delivery_counts(typed_df, delivery_keys).withColumnRenamed(
        "valid", "records_appended"
    )
    if expected_df is not None:
        counts_df = expected_df.join(counts_df, list(delivery_keys), "left").fillna(0)
    return counts_df.withColumn("status", load_status())
