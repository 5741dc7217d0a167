"""Repair jobs: upsert corrected closes, backfill missing closes and replay missing ticks."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    isnull,
    struct,
    when,
)

from pricelake.operators.cleaning import (
    to_daily_rows,
    to_history_rows,
    clean_closes,
    filter_valid,
)
from pricelake.operators.copies import count_duplicates, replicate_rows
from pricelake.operators.keys import prune_to_candidates, join_null_safe
from pricelake.operators.latest import get_last_prices_by_day
from pricelake.plans.snapshot import refresh_snapshot
from pricelake.schemas import DAILY_KEY, TICK_COLUMNS
from pricelake.session import cached, checkpoint_reliably
from pricelake.sources.records import decode_records
from pricelake.sources.table import Table

_MERGED_FOLDERS = "merged_folders"


def merge_closes(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return one row per key with the latest incoming price, or else the highest stored price.

    ``outcome`` records whether the key was ``inserted``, ``updated`` or ``kept``.
    """
    delivery = struct("received_at", "batch_id", "line_no", "close_price").alias(
        "delivery"
    )
    combined_df = incoming_df.select(*DAILY_KEY, delivery).unionByName(
        stored_df.select(*DAILY_KEY, "close_price"), allowMissingColumns=True
    )
    prices_df = combined_df.groupBy(*DAILY_KEY).agg(
        F.max("delivery")["close_price"].alias("new_price"),
        F.max("close_price").alias("old_price"),
        bool_or(isnull("delivery")).alias("is_stored"),
    )
    merged_price = coalesce("new_price", "old_price")
    outcome = (
        when(~col("is_stored"), "inserted")
        .when(merged_price.eqNullSafe(col("old_price")), "kept")
        .otherwise("updated")
    )
    return prices_df.select(
        *DAILY_KEY,
        merged_price.alias("close_price"),
        F.year("close_date").alias("p_year"),
        outcome.alias("outcome"),
    )


def upsert_daily(raw_df: DataFrame, daily: Table) -> None:
    """Upsert closes into the daily table, replacing stored prices with corrected ones.

    Stored keys are also deduplicated. A year partition is rewritten only if the input affects it or
    it has changed since the last merge; ``outcome`` reflects the last merge of the row's partition.
    """
    version = daily.version()
    merged_folders = set(version.notes.get(_MERGED_FOLDERS, ()))
    unmerged_df = daily.read(
        [folder for folder in version.folders if folder not in merged_folders]
    )
    with cached(clean_closes(raw_df).drop("price_date")) as incoming_df:
        affected_df = to_daily_rows(incoming_df).unionByName(
            unmerged_df, allowMissingColumns=True
        )
        partition_and_close_years = explode(array("p_year", F.year("close_date")))
        affected_years = [
            year
            for (year,) in affected_df.select(partition_and_close_years)
            .distinct()
            .collect()
        ]
        affected_folders = version.folders_of(affected_years)
        staged = daily.stage(merge_closes(daily.read(affected_folders), incoming_df))
    final_folders = sorted(
        set(version.folders).difference(affected_folders).union(staged.folders)
    )
    daily.publish(
        staged, version, affected_folders, notes={_MERGED_FOLDERS: final_folders}
    )


def backfill_daily(history_df: DataFrame, daily: Table) -> DataFrame:
    """Backfill missing daily closes from each day's last tick, and return the appended rows."""
    closes_df = get_last_prices_by_day(history_df).withColumnsRenamed(
        {"symbol": "company", "price_day": "close_date", "price": "close_price"}
    )
    version = daily.version()
    stored_keys_df = daily.read(version.folders).select(*DAILY_KEY).distinct()
    missing_df = closes_df.join(stored_keys_df, list(DAILY_KEY), "left_anti")
    return daily.read(daily.append(to_daily_rows(missing_df), checked_against=version))


def replay_missing_ticks(
    records_df: DataFrame, history: Table, snapshot: Table, load_time: datetime
) -> DataFrame:
    """Append the ticks that occur more often in the stream than in the history table.

    Return those ticks with ``in_stream``, ``in_history`` and their difference, ``appended``.
    """
    with cached(
        count_duplicates(
            filter_valid(decode_records(records_df)), TICK_COLUMNS, "in_stream"
        )
    ) as stream_counts_df:
        candidates_df = prune_to_candidates(
            history.read(), stream_counts_df, TICK_COLUMNS, "produced_at"
        )
        missing_df = checkpoint_reliably(
            join_null_safe(
                stream_counts_df,
                count_duplicates(candidates_df, TICK_COLUMNS, "in_history"),
                TICK_COLUMNS,
                "left",
            )
            .fillna(0, ["in_history"])
            .withColumn("appended", col("in_stream") - col("in_history"))
            .filter(col("appended") > 0)
        )
    history.append(to_history_rows(replicate_rows(missing_df, "appended"), load_time))
    refresh_snapshot(history, snapshot, load_time)
    return missing_df
