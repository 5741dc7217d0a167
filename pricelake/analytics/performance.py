"""Per-company performance: period returns, monthly and yearly rollups, and maximum drawdown."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from pricelake.functions.values import widen_to_decimal, ratio_sort_key
from pricelake.operators.closes import company_date_window, get_valid_closes


def period_performance(daily: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute each company's return between its first and last close in a date range.

    Partition pruning limits the scan to the years in the range.
    """
    period_closes = daily.filter(
        col("p_year").between(start_date.year, end_date.year)
        & col("close_date").between(start_date, end_date)
    )
    by_company = get_valid_closes(period_closes).groupBy("company")
    return by_company.agg(
        count("*").alias("close_count"),
        F.min("close_date").alias("first_date"),
        min_by("close_price", "close_date").alias("first_price"),
        F.max("close_date").alias("last_date"),
        max_by("close_price", "close_date").alias("last_price"),
    ).withColumn("period_return", expr("(last_price - first_price) / first_price"))


def price_summary_rollup(closes: DataFrame) -> DataFrame:
    """Summarise each company's closes at the grains ``month``, ``year`` and ``all``.

    Coarser grains are rolled up from the monthly aggregates, so closes are aggregated only once.
    """
    year = F.year("close_date").alias("close_year")
    month = F.month("close_date").alias("close_month")
    monthly_stats = closes.groupBy("company", year, month).agg(
        F.min("close_date").alias("first_date"),
        count("*").alias("close_count"),
        min_by("close_price", "close_date").alias("first_price"),
        max_by("close_price", "close_date").alias("last_price"),
        F.min("close_price").alias("low_price"),
        F.max("close_price").alias("high_price"),
        F.sum(widen_to_decimal("close_price")).alias("price_sum"),
    )
    keys = ["company", "close_year", "close_month"]
    summary = monthly_stats.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.sum("close_count").alias("close_count"),
        min_by("first_price", "first_date").alias("first_price"),
        max_by("last_price", "first_date").alias("last_price"),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
        (F.sum("price_sum").cast("double") / F.sum("close_count")).alias("mean_price"),
    )
    grain = when(isnull("close_year"), "all").when(isnull("close_month"), "year")
    return summary.select(
        "company", grain.otherwise("month").alias("grain"), *summary.columns[1:]
    )


def max_drawdown(closes: DataFrame) -> DataFrame:
    """Return each company's maximum drawdown, with its peak, trough and recovery dates."""
    price = col("close_price")
    close_date = col("close_date")
    # Negate the price so that the minimum struct is the highest close at its earliest date.
    running_peak = F.min(struct((-price).alias("negated"), close_date)).over(
        company_date_window()
    )
    peak_price = -col("peak.negated")
    drawdown = struct(
        ratio_sort_key(price, peak_price).alias("share_left"),
        close_date.alias("trough_date"),
        col("peak.close_date").alias("peak_date"),
        peak_price.alias("peak_price"),
        ((peak_price - price) / peak_price).alias("drawdown"),
    )
    worst_drawdown = F.min(when(price < peak_price, drawdown)).over(
        Window.partitionBy("company")
    )
    has_recovered = (close_date > col("worst.trough_date")) & (
        price >= col("worst.peak_price")
    )
    return (
        closes.withColumn("peak", running_peak)
        .withColumn("worst", worst_drawdown)
        .groupBy("company")
        .agg(
            zeroifnull(F.max("worst.drawdown")).alias("max_drawdown"),
            F.max("worst.peak_date").alias("peak_date"),
            F.max("worst.trough_date").alias("trough_date"),
            F.min(when(has_recovered, close_date)).alias("recovery_date"),
        )
    )
