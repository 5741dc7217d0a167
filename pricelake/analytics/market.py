"""Daily market-wide metrics: top movers and an equal-weighted index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, product, row_number, when

from pricelake.operators.closes import daily_returns


def top_daily_movers(closes: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's top gainers and losers, breaking ties by company name.

    Spark also applies the limit before the shuffle, so no task has to rank all of a day's companies.
    """
    change = col("price_change")
    rank_window = Window.partitionBy("close_date", "side").orderBy(
        F.abs("daily_return").desc(), "company"
    )
    return (
        daily_returns(closes)
        .filter(change != 0)
        .withColumn("side", when(change > 0, "gainer").otherwise("loser"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("close_date", "side", "place", "company", "close_price", "daily_return")
    )


def compute_market_index(closes: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compound daily mean returns into an equal-weighted index, with advance/decline counts."""
    change = col("price_change")
    returns = daily_returns(closes).filter(change.isNotNull())
    daily_stats = returns.groupBy("close_date").agg(
        count_if(change > 0).alias("risers"),
        count_if(change < 0).alias("fallers"),
        count_if(change == 0).alias("unchanged"),
        avg("daily_return").alias("mean_return"),
    )
    # The window is unpartitioned, but only processes one row per date.
    growth = product(1 + col("mean_return")).over(Window.orderBy("close_date"))
    return daily_stats.withColumn("index_level", base_level * growth)
