"""Data quality audits for issues in the stored tables that the loaders do not reject."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collate,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    to_date,
    trim,
    upper,
    when,
)

from pricelake import lake
from pricelake.functions.times import seconds_between
from pricelake.operators.copies import count_duplicates
from pricelake.operators.keys import join_null_safe
from pricelake.operators.latest import is_in_correct_partition, get_last_prices_by_day
from pricelake.operators.running import agg_preceding, with_running_aggregates
from pricelake.schemas import DAILY_KEY, TICK_COLUMNS
from pricelake.session import checkpoint_reliably


def audit_tables(daily: DataFrame, history: DataFrame) -> DataFrame:
    """Count nulls, non-positive prices, wrong-partition rows and duplicates per table and year."""
    closes = daily.select("company", "close_price", "close_date", "p_year").toDF(
        *TICK_COLUMNS, "p_year"
    )
    return _audit_table(closes, lake.DAILY_TABLE_NAME).unionByName(
        _audit_table(history, lake.HISTORY_TABLE_NAME)
    )


def _audit_table(df: DataFrame, table_name: str) -> DataFrame:
    checks = {
        "null_symbols": isnull("symbol"),
        "null_prices": isnull("price"),
        "nonpositive_prices": col("price") <= 0,
        "wrong_year": ~is_in_correct_partition(),
    }
    occurrences = col("copies")
    row_counts = count_duplicates(df, [*TICK_COLUMNS, "p_year"])
    return row_counts.groupBy(lit(table_name).alias("table_name"), "p_year").agg(
        F.sum(occurrences).alias("row_count"),
        *(
            F.sum(when(condition, occurrences).otherwise(0)).alias(name)
            for name, condition in checks.items()
        ),
        F.sum(occurrences - 1).alias("surplus_rows"),
    )


def find_daily_key_conflicts(daily: DataFrame) -> DataFrame:
    """Return duplicate keys, flagging those with conflicting prices."""
    null_price_count = when(isnull("close_price"), col("copies")).otherwise(0)
    price_counts = count_duplicates(daily, [*DAILY_KEY, "close_price"])
    key_stats = price_counts.groupBy(*DAILY_KEY).agg(
        F.sum("copies").alias("row_count"),
        F.sum(null_price_count).alias("null_prices"),
        count("close_price").alias("distinct_prices"),
        F.min("close_price").alias("low_price"),
        F.max("close_price").alias("high_price"),
        (count("close_price") > 1).alias("conflicting"),
    )
    return key_stats.filter(col("row_count") > 1)


def reconcile_daily_with_ticks(daily: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each stored close with that day's last tick, within the date range of the ticks."""
    tick_date = to_date("produced_at")
    date_range = (
        history.filter(isnotnull("symbol"))
        .agg(array(F.min(tick_date), F.max(tick_date)))
        .scalar()
    )
    closes = (
        daily.dropna(subset=["company", "close_price"])
        .filter(col("close_date").between(date_range[0], date_range[1]))
        .groupBy(col("company").alias("symbol"), col("close_date").alias("price_day"))
        .agg(F.max("close_price").alias("close_price"))
    )
    last_ticks = get_last_prices_by_day(history).selectExpr(
        "symbol", "price_day", "price AS last_price"
    )
    outcome = (
        when(isnull("close_price"), "no_close")
        .when(isnull("last_price"), "no_ticks")
        .when(col("close_price") == col("last_price"), "match")
        .otherwise("differs")
    )
    return closes.join(last_ticks, ["symbol", "price_day"], "full").withColumn(
        "outcome", outcome
    )


def find_stale_symbols(
    history: DataFrame, daily: DataFrame, max_inactive_days: int = 7
) -> DataFrame:
    """Return symbols with no recent tick as of the latest load, and companies with no ticks."""
    as_of_date = history.agg(to_date(F.max("etl_loading_ts"))).scalar()
    last_ticks = history.groupBy("symbol").agg(
        F.max("produced_at").alias("last_tick_at")
    )
    last_closes = daily.groupBy(col("company").alias("symbol")).agg(
        F.max("close_date").alias("last_close_date")
    )
    return (
        last_ticks.withColumn("silent_days", datediff(as_of_date, "last_tick_at"))
        .join(last_closes, "symbol", "full")
        .filter(isnotnull("symbol"))
        .filter(isnull("last_tick_at") | (col("silent_days") > max_inactive_days))
    )


def count_late_ticks_by_day(
    history: DataFrame, late_threshold: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count late, future-dated and out-of-order ticks per load date.

    Ticks are first aggregated by symbol and load, which gives every count except out-of-order.
    Only loads with a tick older than the symbol's high-water mark are joined back to the ticks.
    """
    load_keys = ["symbol", "etl_loading_ts"]
    produced_at = col("produced_at")
    loaded_at = col("etl_loading_ts")
    load_day = to_date(loaded_at).alias("load_day")

    count_aggs = {
        "tick_count": count("*"),
        "late_ticks": count_if(loaded_at - produced_at > lit(late_threshold)),
        "future_ticks": count_if(loaded_at < produced_at),
    }
    load_aggs = count_aggs | {
        "newest": F.max(produced_at),
        "oldest": F.min(produced_at),
    }
    load_stats = checkpoint_reliably(
        history.groupBy(load_keys).agg(
            *(v.alias(name) for name, v in load_aggs.items())
        )
    )
    out_of_order_loads = with_running_aggregates(
        load_stats,
        ["symbol"],
        ["etl_loading_ts"],
        load_day,
        reached=agg_preceding(F.max, col("newest")),
    ).filter("oldest < reached")
    out_of_order_counts = (
        join_null_safe(history, out_of_order_loads, load_keys)
        .filter(produced_at < col("reached"))
        .groupBy(load_day)
        .agg(count("*").alias("out_of_order"))
    )

    max_delay = floor(F.max(seconds_between(col("oldest"), loaded_at))).cast("bigint")
    daily_stats = load_stats.groupBy(load_day).agg(
        count_distinct(loaded_at).alias("loads"),
        *(F.sum(name).alias(name) for name in count_aggs),
        max_delay.alias("max_delay_seconds"),
    )
    report = daily_stats.join(out_of_order_counts, "load_day", "left").fillna(
        0, ["out_of_order"]
    )
    return report.select(*daily_stats.columns[:-1], "out_of_order", "max_delay_seconds")


def find_symbol_spelling_variants(history: DataFrame, daily: DataFrame) -> DataFrame:
    """Return tickers that differ only in case or space padding, with the most frequent spelling."""
    occurrences = history.selectExpr(
        "symbol AS spelling", "true AS is_tick"
    ).unionByName(daily.selectExpr("company AS spelling", "false AS is_tick"))
    # The Unicode collation makes upper-casing independent of the executors' locale.
    normal_form = collate(upper(collate(trim("spelling"), "UNICODE")), "UTF8_BINARY")
    spellings = (
        occurrences.filter(isnotnull("spelling"))
        .groupBy("spelling")
        .agg(
            normal_form.alias("normal_form"),
            count_if("is_tick").alias("tick_rows"),
            count_if(~col("is_tick")).alias("daily_rows"),
        )
    )
    frequency_sort_key = struct(-(col("tick_rows") + col("daily_rows")), "spelling")
    normal_forms = spellings.groupBy("normal_form").agg(
        min_by("spelling", frequency_sort_key).alias("preferred"),
        count("*").alias("variants"),
    )
    ambiguous_forms = normal_forms.filter(col("variants") > 1)
    return spellings.join(ambiguous_forms, "normal_form").select(
        *spellings.columns, "preferred"
    )
