"""Per-company time series of valid closing prices and returns.

A series has at most one row per date. Windows and arrays over one company's series are therefore
bounded by the number of dates, regardless of that company's row count in the stored table.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    isnotnull,
    lag,
    ln,
    sort_array,
    struct,
    unix_date,
)

from pricelake.schemas import DAILY_KEY


def company_date_window() -> WindowSpec:
    """Return a window partitioned by company and ordered by ascending close date."""
    return Window.partitionBy("company").orderBy("close_date")


def get_valid_closes(daily_df: DataFrame) -> DataFrame:
    """Return the highest positive price per company and date, excluding null companies."""
    grouped = daily_df.where(_is_valid_close()).groupBy(*DAILY_KEY)
    return grouped.agg(F.max("close_price").alias("close_price"))


def broadcast_join_by_date(df: DataFrame, calendar_df: DataFrame, on: str) -> DataFrame:
    """Broadcast join a table with at most one row per date, to avoid shuffling ``df``.

    The broadcast size is bounded: even all dates in years 1 to 9999 total only 3.7 million rows.
    """
    return df.join(broadcast(calendar_df), on)


def with_previous_price(closes_df: DataFrame) -> DataFrame:
    """Add ``previous_date`` and ``previous_price`` from the prior close, regardless of gaps."""
    return closes_df.withColumns(
        {
            "previous_date": lag("close_date").over(company_date_window()),
            "previous_price": lag("close_price").over(company_date_window()),
        }
    )


def daily_returns(closes_df: DataFrame) -> DataFrame:
    """Add ``price_change`` and ``daily_return``. Both are null for a company's first close."""
    price_change = col("close_price") - col("previous_price")
    return with_previous_price(closes_df).withColumns(
        {
            "price_change": price_change,
            "daily_return": price_change / col("previous_price"),
        }
    )


def log_returns(closes_df: DataFrame) -> DataFrame:
    """Add ``log_return``, dropping each company's first close."""
    lagged_df = with_previous_price(closes_df).where(isnotnull("previous_price"))
    return lagged_df.withColumn(
        "log_return", ln(col("close_price") / col("previous_price"))
    )


def return_series(closes_df: DataFrame, min_returns: int) -> DataFrame:
    """Collect log returns into arrays, one row per company with at least ``min_returns`` of them.

    ``days`` (since the Unix epoch) and ``returns`` are sorted by date, and ``return_count`` is
    their length.
    """
    point = struct(unix_date("close_date").alias("day"), "log_return")
    series_df = (
        log_returns(closes_df)
        .groupBy("company")
        .agg(
            count("*").alias("return_count"),
            sort_array(collect_list(point)).alias("points"),
        )
    )
    return series_df.where(col("return_count") >= min_returns).selectExpr(
        "company", "return_count", "points.day AS days", "points.log_return AS returns"
    )


def to_return_matrix(
    series_pdf: pd.DataFrame, days: np.ndarray, fill_value: float = 0.0
) -> np.ndarray:
    """Pivot a task's `return_series` rows to a matrix over ``days``, which must be sorted."""
    matrix = np.full((len(series_pdf), len(days)), fill_value)
    for row, company_days, returns in zip(matrix, series_pdf.days, series_pdf.returns):
        row[np.searchsorted(days, company_days)] = returns
    return matrix


def _is_valid_close() -> Column:
    return isnotnull("company") & (col("close_price") > 0)
