"""Backtest a momentum strategy with monthly portfolio rebalancing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lit,
    max_by,
    product,
    struct,
    trunc,
    year,
    zeroifnull,
)

from pricelake.functions.values import ratio_sort_key, integer_divide
from pricelake.operators.closes import broadcast_join_by_date
from pricelake.operators.running import (
    agg_preceding,
    with_balanced_slices,
    with_running_aggregates,
)
from pricelake.session import checkpoint_reliably


def backtest_momentum(
    closes: DataFrame, num_portfolios: int = 5, lookback_months: int = 3
) -> DataFrame:
    """Sort companies into monthly portfolios by their return over the prior ``lookback_months``.

    Portfolio 1 holds the worst performers. For each ``month_start`` and ``portfolio``, return the
    number of ``members``, how many ``entered``, their ``mean_return`` for the month and the
    portfolio's cumulative ``growth``. A member with no close in the month has a return of 0.
    """
    members = _assign_portfolios(
        _get_eligible_companies(closes, lookback_months), num_portfolios
    )
    company_window = Window.partitionBy("company").orderBy("month_start")
    previous_holding = lag(struct(add_months("month_start", 1), "portfolio")).over(
        company_window
    )
    monthly_stats = (
        members.withColumn(
            "stayed", previous_holding.eqNullSafe(struct("month_start", "portfolio"))
        )
        .groupBy("month_start", "portfolio")
        .agg(
            count("*").alias("members"),
            count_if(~col("stayed")).alias("entered"),
            avg("member_return").alias("mean_return"),
        )
    )
    portfolio_window = Window.partitionBy("portfolio").orderBy("month_start")
    return monthly_stats.withColumn(
        "growth", product(1 + col("mean_return")).over(portfolio_window)
    )


def _get_eligible_companies(closes: DataFrame, lookback_months: int) -> DataFrame:
    """Return eligible companies per ``month_start``, with momentum (``rise``) and monthly return."""
    month = trunc("close_date", "month").alias("month")
    last_close = max_by("close_price", "close_date").alias("price")
    monthly_prices = checkpoint_reliably(
        closes.groupBy("company", month).agg(last_close)
    )
    company_window = Window.partitionBy("company").orderBy(
        year("month") * 12 + F.month("month")
    )

    def get_price_at(month_offset: int) -> Column:
        return F.max("price").over(
            company_window.rangeBetween(month_offset, month_offset)
        )

    price = col("price")
    candidates = monthly_prices.withColumns(
        {"before": get_price_at(-lookback_months), "after": get_price_at(1)}
    )
    is_eligible = isnotnull("before") & (
        col("month") < monthly_prices.agg(F.max("month")).scalar()
    )
    return candidates.filter(is_eligible).select(
        add_months("month", 1).alias("month_start"),
        "company",
        ratio_sort_key(price, col("before")).alias("rise"),
        zeroifnull((col("after") - price) / price).alias("member_return"),
    )


def _assign_portfolios(candidates: DataFrame, num_portfolios: int) -> DataFrame:
    """Assign portfolios by momentum rank, ranking in slices so that no task sorts a whole month."""
    group_keys = ["month_start"]
    sort_keys = ["rise", "company"]
    sliced = with_balanced_slices(candidates, group_keys, sort_keys)
    ranked = with_running_aggregates(
        sliced,
        group_keys,
        sort_keys,
        col("slice_no"),
        rank=agg_preceding(F.sum, lit(1)),
    )
    with_counts = broadcast_join_by_date(
        ranked, sliced.groupBy(group_keys).count(), "month_start"
    )
    portfolio = integer_divide(num_portfolios * zeroifnull("rank"), col("count")) + 1
    return with_counts.withColumn("portfolio", portfolio.cast("int"))
