"""Find and fill gaps in daily closes. A trading day is a date on which any company has a close."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lead, row_number, sequence

from pricelake.operators.closes import company_date_window, broadcast_join_by_date


def build_trading_calendar(closes: DataFrame) -> DataFrame:
    """Number the trading days. The unpartitioned window only processes one row per date."""
    trading_days = closes.select("close_date").distinct()
    return trading_days.withColumn(
        "day_no", row_number().over(Window.orderBy("close_date"))
    )


def find_daily_gaps(closes: DataFrame) -> DataFrame:
    """Return each range of missing trading days between a company's consecutive closes."""
    calendar = build_trading_calendar(closes)
    gaps = _with_day_numbers(closes, calendar).selectExpr(
        "company",
        "day_no + 1 AS start_no",
        "next_no - 1 AS end_no",
        "CAST(next_no - day_no - 1 AS bigint) AS missing_days",
    )
    gaps = gaps.filter(col("missing_days") > 0)
    for bound in ("start", "end"):
        gaps = broadcast_join_by_date(
            gaps, calendar.toDF(f"gap_{bound}", f"{bound}_no"), f"{bound}_no"
        )
    return gaps.select("company", "gap_start", "gap_end", "missing_days")


def fill_daily_gaps(closes: DataFrame) -> DataFrame:
    """Forward-fill each close over missing trading days until the company's next close."""
    calendar = build_trading_calendar(closes)
    fill_range = sequence("day_no", coalesce(col("next_no") - 1, "day_no"))
    filled_closes = _with_day_numbers(closes, calendar).select(
        "company",
        explode(fill_range).alias("day_no"),
        "close_price",
        col("close_date").alias("source_date"),
    )
    return broadcast_join_by_date(filled_closes, calendar, "day_no").selectExpr(
        "company",
        "close_date",
        "close_price",
        "source_date",
        "source_date != close_date AS filled",
    )


def _with_day_numbers(closes: DataFrame, calendar: DataFrame) -> DataFrame:
    numbered_closes = broadcast_join_by_date(closes, calendar, "close_date")
    return numbered_closes.withColumn(
        "next_no", lead("day_no").over(company_date_window())
    )
