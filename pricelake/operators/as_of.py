"""As-of joins between ticks and daily facts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_add,
    isnotnull,
    isnull,
    last,
    struct,
    to_date,
)


def join_as_of_day(ticks: DataFrame, facts: DataFrame) -> DataFrame:
    """Left join each tick to its symbol's latest fact with a ``day`` on or before the tick's date.

    ``facts`` must have at most one row per ``symbol`` and ``day``. The window runs over days, so
    its size is bounded by the calendar. Ticks only go through an equi-join, where Spark can split
    skewed partitions.
    """
    value_columns = [name for name in facts.columns if name not in ("symbol", "day")]
    dated_ticks = ticks.withColumn("day", to_date("produced_at"))
    join_keys = (
        dated_ticks.select("symbol", "day").filter(isnotnull("symbol")).distinct()
    )
    fact_structs = facts.select("symbol", "day", struct(*value_columns).alias("fact"))
    as_of_window = Window.partitionBy("symbol").orderBy("day")
    lookup = (
        fact_structs.unionByName(join_keys, allowMissingColumns=True)
        .withColumn("answer", last("fact", ignorenulls=True).over(as_of_window))
        .filter(isnull("fact") & isnotnull("answer"))
        .select("symbol", "day", "answer.*")
    )
    return dated_ticks.join(lookup, ["symbol", "day"], "left").select(
        *ticks.columns, *value_columns
    )


def with_previous_close(ticks: DataFrame, closes: DataFrame) -> DataFrame:
    """Add ``previous_date`` and ``previous_close`` from the last close before the tick's date."""
    facts = closes.select(
        col("company").alias("symbol"),
        date_add("close_date", 1).alias("day"),
        col("close_date").alias("previous_date"),
        col("close_price").alias("previous_close"),
    )
    return join_as_of_day(ticks, facts)
