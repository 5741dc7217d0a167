"""Detect stock splits, which look like crashes in unadjusted closes, and adjust for them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lag, lead, lit, product, when

from pricelake.functions.values import widen_to_decimal, integer_divide
from pricelake.operators.closes import company_date_window
from pricelake.sources.table import Table


def adjusted_table(spark: SparkSession, path: str) -> Table:
    """Return the table at ``path`` that stores the output of `adjust_for_splits`."""
    closes_schema = "company string, close_date date, close_price bigint"
    return Table(
        spark, path, f"{closes_schema}, split_factor bigint, adjusted_price double"
    )


def adjust_for_splits(
    closes: DataFrame, min_price: int = 10, window_size: int = 5
) -> DataFrame:
    """Add each close's ``split_factor`` (1 if no split) and its price divided by all later factors.

    A split is a sustained price drop by an integer factor, within a 10% tolerance. The preceding
    ``window_size`` closes must all be at least 50% above the highest of the ``window_size`` closes
    starting at the split. Closes below ``min_price`` have too little precision to detect a split.
    All checks use exact arithmetic.
    """
    price = widen_to_decimal("close_price")
    previous_price = widen_to_decimal(lag("close_price").over(company_date_window()))
    factor = integer_divide(2 * previous_price + price, 2 * price)
    lowest_before = widen_to_decimal(
        F.min("close_price").over(company_date_window().rowsBetween(-window_size, -1))
    )
    highest_after = widen_to_decimal(
        F.max("close_price").over(company_date_window().rowsBetween(0, window_size - 1))
    )
    is_split = (
        (col("close_price") >= min_price)
        & lag("close_price", window_size).over(company_date_window()).isNotNull()
        & lead("close_price", window_size - 1).over(company_date_window()).isNotNull()
        & (2 * lowest_before >= 3 * highest_after)
        & (10 * F.abs(previous_price - factor * price) <= factor * price)
    )
    date_desc_window = Window.partitionBy("company").orderBy(desc("close_date"))
    adjustment_factor = product("split_factor").over(
        date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_factors = closes.withColumn(
        "split_factor", when(is_split, factor).otherwise(1)
    )
    return with_factors.withColumn(
        "adjusted_price", col("close_price") / coalesce(adjustment_factor, lit(1.0))
    )
