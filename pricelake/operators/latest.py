"""Order ticks by recency: latest event time first, with ties broken by highest price."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, to_date, year, zeroifnull

from pricelake.functions.times import period_start
from pricelake.operators.copies import count_duplicates, replicate_rows
from pricelake.operators.running import agg_following, with_running_aggregates
from pricelake.schemas import TICK_COLUMNS


def recency_key() -> Column:
    """Return a struct sort key that orders ticks by event time, then price."""
    return struct("produced_at", "price")


def is_in_correct_partition(time_column: str = "produced_at") -> Column:
    """Check that ``p_year`` matches the row's year. The snapshot ignores rows where it doesn't."""
    return col("p_year") == year(time_column)


def get_latest_ticks(ticks_df: DataFrame, *periods: Column | str) -> DataFrame:
    """Return the latest tick per symbol, or per symbol and period.

    With partial aggregation, only one row per task and group is shuffled.
    """
    latest_df = ticks_df.groupBy("symbol", *periods).agg(
        F.max(recency_key()).alias("tick")
    )
    return latest_df.select("*", "tick.price", "tick.produced_at").drop("tick")


def latest_prices(history_df: DataFrame) -> DataFrame:
    """Return each symbol's latest correctly partitioned tick across all years, in one scan."""
    return get_latest_ticks(history_df.filter(is_in_correct_partition()))


def get_last_prices_by_day(history_df: DataFrame) -> DataFrame:
    """Return the last tick per non-null symbol and ``price_day``, regardless of partition."""
    non_null_df = history_df.filter(isnotnull("symbol"))
    return get_latest_ticks(non_null_df, to_date("produced_at").alias("price_day"))


def rank_by_recency(history_df: DataFrame) -> DataFrame:
    """Rank each symbol's correctly partitioned ticks from 1, newest first, without gaps or ties.

    Duplicates are collapsed before sorting, and each sort covers at most one hour of one symbol.
    """
    tick_counts_df = count_duplicates(
        history_df.filter(is_in_correct_partition()), TICK_COLUMNS
    )
    running_counts_df = with_running_aggregates(
        tick_counts_df,
        keys=["symbol"],
        order=["produced_at", "price"],
        slices=period_start(col("produced_at"), 60),
        newer=agg_following(F.sum, col("copies")),
    )
    ranking = (zeroifnull("newer") + col("copy_no")).alias("ranking")
    return replicate_rows(running_counts_df, "copies").select(
        "symbol", ranking, "price", "produced_at"
    )
