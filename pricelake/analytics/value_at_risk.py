"""Historical value at risk (VaR) of one share per company, backtested against the next day's loss.

A day's scenario losses are its closes times the returns of each recent day, summed over companies.
A join would produce one row per close and scenario. Instead, each task multiplies its companies'
closes and returns as matrices, one block of days at a time, and shuffles only daily partial sums.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lead,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from pricelake.functions.values import widen_to_decimal
from pricelake.operators.closes import (
    company_date_window,
    daily_returns,
    broadcast_join_by_date,
)
from pricelake.session import checkpoint_reliably


def backtest_value_at_risk(
    closes: DataFrame, num_scenarios: int = 250, loss_rank: int = 3
) -> DataFrame:
    """Backtest VaR for each trading day that has at least ``num_scenarios`` earlier trading days.

    ``value_at_risk`` is the ``loss_rank``-th largest loss from applying the last ``num_scenarios``
    daily returns to that day's ``portfolio_value``. ``breached`` is true if ``next_loss`` exceeds
    it. ``next_loss`` covers only companies that also have a close on the next trading day, and is
    null on the last day.
    """
    date_window = Window.orderBy("close_date")
    calendar = checkpoint_reliably(
        closes.select("close_date")
        .distinct()
        .withColumn("day_no", row_number().over(date_window) - 1)
        .withColumn("is_last", lead("close_date").over(date_window).isNull())
    )
    price = col("close_price")
    day_no = col("day_no")
    price_drop = price - lead(price).over(company_date_window())
    holdings = daily_returns(
        broadcast_join_by_date(closes, calendar, "close_date")
    ).withColumn(
        "fall",
        when(
            lead(day_no).over(company_date_window()) == day_no + 1, price_drop
        ).otherwise(0),
    )
    point = struct(
        day_no, price, zeroifnull("daily_return").alias("daily_return"), "fall"
    )
    company_series = checkpoint_reliably(
        holdings.groupBy("company").agg(collect_list(point).alias("points"))
    )

    daily_totals = (
        company_series.select(inline("points"))
        .groupBy(day_no)
        .agg(
            F.sum(widen_to_decimal(price)).alias("portfolio_value"),
            F.sum(widen_to_decimal("fall")).alias("fall"),
        )
    )
    losses_by_day = _compute_scenario_losses(company_series, num_scenarios).groupBy(
        day_no
    )
    value_at_risk = sort_array(collect_list("loss"), asc=False)[loss_rank - 1]
    daily_risk = broadcast_join_by_date(
        daily_totals, losses_by_day.agg(value_at_risk.alias("value_at_risk")), "day_no"
    )
    next_loss = when(~col("is_last"), col("fall"))
    return broadcast_join_by_date(daily_risk, calendar, "day_no").select(
        "close_date",
        "portfolio_value",
        "value_at_risk",
        next_loss.alias("next_loss"),
        (next_loss > col("value_at_risk")).alias("breached"),
    )


def _compute_scenario_losses(
    company_series: DataFrame, num_scenarios: int
) -> DataFrame:
    """Return the portfolio ``loss`` for each ``day_no`` and scenario."""

    def compute_partial_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offsets = np.arange(num_scenarios)
        for batch in batches:
            company_indices = np.repeat(
                np.arange(len(batch)), batch["points"].value_lengths()
            )
            days, prices, returns, _ = (
                field.to_numpy() for field in batch["points"].flatten().flatten()
            )

            def to_dense_matrix(
                values: np.ndarray, start_day: int, num_days: int
            ) -> np.ndarray:
                in_range = (days >= start_day) & (days < start_day + num_days)
                matrix = np.zeros((num_days, len(batch)))
                matrix[days[in_range] - start_day, company_indices[in_range]] = values[
                    in_range
                ]
                return matrix

            for block_start in (
                np.unique(days[days >= num_scenarios] // num_scenarios) * num_scenarios
            ):
                exposures = to_dense_matrix(prices, block_start, num_scenarios)
                pnl = (
                    exposures
                    @ to_dense_matrix(
                        returns, block_start - num_scenarios + 1, 2 * num_scenarios - 1
                    ).T
                )
                scenario_pnl = pnl[offsets[:, None], offsets[:, None] + offsets]
                loss_batch = pa.record_batch(
                    {"day_no": block_start + offsets, "losses": list(-scenario_pnl)}
                )
                yield loss_batch.filter(exposures.any(1))

    partial_losses = company_series.select("points").mapInArrow(
        compute_partial_losses, "day_no bigint, losses array<double>"
    )
    exploded_losses = partial_losses.select(
        "day_no", posexplode("losses").alias("scenario", "loss")
    )
    return exploded_losses.groupBy("day_no", "scenario").agg(
        F.sum("loss").alias("loss")
    )
