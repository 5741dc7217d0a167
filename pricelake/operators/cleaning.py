"""Cast raw ticks and closes to typed columns and flag invalid rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when, year

from pricelake.functions.times import time_literal
from pricelake.functions.values import (
    parse_event_date,
    parse_event_time,
    parse_strict_date,
    parse_formatted_date,
    parse_formatted_time,
    whole_price,
)
from pricelake.operators.columns import with_columns_once
from pricelake.schemas import DAILY_KEY, TICK_COLUMNS

BAD_PRICE = "bad_price"
BAD_TIME = "bad_time"


def rejection_reason(price: str, time: str) -> Column:
    """Return a row's rejection reason or null. Price is checked first; ticker is not validated."""
    return when(isnull(price), BAD_PRICE).when(isnull(time), BAD_TIME)


def filter_valid(typed_df: DataFrame) -> DataFrame:
    """Keep the rows where ``fault`` is null, and drop that column."""
    return typed_df.filter(isnull("fault")).drop("fault")


def cast_ticks(raw: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Cast ``price`` and ``produced_at``, and add the rejection reason as ``fault``.

    Timestamps are parsed as ISO, falling back to ``time_formats``.
    """
    raw_time = col("produced_at")
    parsed_time = coalesce(
        parse_event_time(raw_time), parse_formatted_time(raw_time, time_formats)
    )
    typed_df = with_columns_once(
        raw, price=whole_price(col("price")), produced_at=parsed_time
    )
    return typed_df.withColumn("fault", rejection_reason("price", "produced_at"))


def clean_ticks(raw: DataFrame) -> DataFrame:
    """Cast raw ticks and drop rows with an invalid price or timestamp."""
    return filter_valid(cast_ticks(raw))


def type_closes(raw: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Cast ``close_price``, and add ``close_date`` and the rejection reason as ``fault``.

    ``price_date`` is parsed as ISO, falling back to ``date_formats``. Rows are cast independently.
    """
    raw_date = col("price_date")
    parsed_date = coalesce(
        parse_event_date(raw_date), parse_formatted_date(raw_date, date_formats)
    )
    typed_df = with_columns_once(
        raw, close_date=parsed_date, close_price=whole_price(col("close_price"))
    )
    return typed_df.withColumn("fault", rejection_reason("close_price", "close_date"))


def type_closes_strictly(raw: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Like `type_closes`, but ISO values must be date-only, and null prices are allowed."""
    raw_date = col("price_date")
    typed_df = with_columns_once(
        raw,
        close_date=coalesce(
            parse_strict_date(raw_date), parse_formatted_date(raw_date, date_formats)
        ),
        close_price=whole_price(col("close_price")),
        has_price=isnotnull("close_price"),
    )
    is_malformed_price = col("has_price") & isnull("close_price")
    reason = when(is_malformed_price, BAD_PRICE).when(isnull("close_date"), BAD_TIME)
    return typed_df.withColumn("fault", reason).drop("has_price")


def clean_closes(raw: DataFrame) -> DataFrame:
    """Cast raw closes and drop rows with an invalid price or date."""
    return filter_valid(type_closes(raw))


def rescue_closes(raw: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Cast raw closes using fallback date formats, and add ``p_year`` and ``outcome``.

    The outcome is the rejection reason, ``rescued`` if a fallback format was needed, or ``clean``.
    """
    parse_outcome = when(
        parse_event_date(col("price_date")).isNull(), "rescued"
    ).otherwise("clean")
    new_columns = {
        "p_year": year("close_date"),
        "outcome": coalesce("fault", parse_outcome),
    }
    return type_closes(raw, date_formats).withColumns(new_columns).drop("fault")


def to_daily_rows(closes_df: DataFrame) -> DataFrame:
    """Project typed closes to the daily table schema."""
    return closes_df.select(
        *DAILY_KEY, "close_price", year("close_date").alias("p_year")
    )


def to_history_rows(
    ticks_df: DataFrame, load_time: datetime, *extra_columns: str
) -> DataFrame:
    """Project typed ticks to the history table schema, using the event year as partition value."""
    load_ts = time_literal(load_time).alias("etl_loading_ts")
    return ticks_df.select(
        *TICK_COLUMNS, load_ts, year("produced_at").alias("p_year"), *extra_columns
    )
