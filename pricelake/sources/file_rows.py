"""Helpers for DataFrames with one row per file and the file contents in ``file_text``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, octet_length, substr, when

LARGE_FILE_THRESHOLD_BYTES = 2 * 1024 * 1024


def is_large_file() -> Column:
    """Return whether a file exceeds the size threshold for parsing in a single task."""
    return octet_length("file_text") > LARGE_FILE_THRESHOLD_BYTES


def strip_byte_order_mark(text: Column) -> Column:
    """Strip a leading byte order mark (BOM), as Spark's line reader does."""
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def split_and_rebalance(
    files: DataFrame, split_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Split files into lines with ``split_fn``, repartitioning only the lines from large files."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    large_file_lines = split_fn(files.filter(is_large_file())).repartition(parallelism)
    return split_fn(files.filter(~is_large_file())).unionByName(large_file_lines)
