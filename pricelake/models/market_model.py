"""Estimate each company's sensitivity to the market."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from pricelake.operators.closes import broadcast_join_by_date, log_returns

# Means of equal values can differ by floating-point error and should still count as constant.
_RELATIVE_TOLERANCE = 1e-12


def fit_market_model(closes: DataFrame, min_returns: int = 60) -> DataFrame:
    """Regress each company's log returns on the equal-weighted market return for the same dates.

    ``alpha``, ``beta`` and ``r_squared`` are null where constant returns leave them undefined.
    """
    returns = log_returns(closes).select(
        "company", "close_date", col("log_return").alias("own")
    )
    market_returns = returns.groupBy("close_date").agg(avg("own").alias("market"))
    by_company = broadcast_join_by_date(returns, market_returns, "close_date").groupBy(
        "company"
    )
    return by_company.agg(
        count("*").alias("return_count"),
        when(_has_variance("market"), regr_intercept("own", "market")).alias("alpha"),
        when(_has_variance("market"), regr_slope("own", "market")).alias("beta"),
        when(
            _has_variance("market") & _has_variance("own"), regr_r2("own", "market")
        ).alias("r_squared"),
    ).filter(col("return_count") >= min_returns)


def _has_variance(column: str) -> Column:
    return F.max(column) - F.min(column) > _RELATIVE_TOLERANCE * F.abs(F.max(column))
