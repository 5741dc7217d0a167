"""Quarantine rejected rows and reprocess them later with additional date formats."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, when

from pricelake import schemas
from pricelake.operators.cleaning import (
    to_daily_rows,
    to_history_rows,
    type_closes,
    cast_ticks,
    filter_valid,
)
from pricelake.plans.daily_load import get_new_closes
from pricelake.plans.snapshot import refresh_snapshot
from pricelake.session import cached
from pricelake.sources.table import LoadId, Table


def tick_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected raw ticks at ``path``."""
    return Table(spark, path, f"{schemas.RAW_TICKS_SCHEMA}, reason string")


def daily_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected raw closes at ``path``."""
    return Table(spark, path, f"{schemas.RAW_DAILY_SCHEMA}, reason string")


def load_ticks_with_quarantine(
    raw_df: DataFrame,
    history: Table,
    quarantine: Table,
    load_time: datetime,
    load: LoadId | None = None,
    time_formats: Sequence[str] = (),
) -> None:
    """Append valid ticks to the history and quarantine the invalid ones unchanged."""
    with cached(_parse_ticks(raw_df, time_formats)) as ticks_df:
        quarantine.append(_get_rejected_rows(ticks_df), load)
        history.append(to_history_rows(filter_valid(ticks_df), load_time), load)


def load_daily_with_quarantine(
    raw_df: DataFrame,
    daily: Table,
    quarantine: Table,
    load: LoadId | None = None,
    date_formats: Sequence[str] = (),
) -> None:
    """Load raw closes as one batch and quarantine the invalid ones unchanged."""
    with cached(_parse_closes(raw_df, date_formats)) as closes_df:
        quarantine.append(_get_rejected_rows(closes_df), load)
        _append_new_closes(closes_df, daily)


def reload_ticks(
    quarantine: Table,
    history: Table,
    snapshot: Table,
    load_time: datetime,
    time_formats: Sequence[str],
) -> DataFrame:
    """Move quarantined ticks that are valid under ``time_formats`` to the history and return them.

    The history commit also records the source folders and the formats used. If a run fails after
    that commit, the next run removes exactly those ticks from the quarantine.
    """
    previous_folders, previous_formats = history.version().notes.get(
        quarantine.root.uri, ([], [])
    )
    if previous_folders and set(previous_folders) <= set(quarantine.version().folders):
        _rewrite_quarantine(
            _parse_ticks(
                _read_quarantined_rows(quarantine, previous_folders), previous_formats
            ),
            quarantine,
            previous_folders,
        )

    quarantine_version = quarantine.version()
    recovered_folders = []
    with cached(
        _parse_ticks(
            _read_quarantined_rows(quarantine, quarantine_version.folders), time_formats
        )
    ) as ticks_df:
        staged = history.stage(
            history.balanced(to_history_rows(filter_valid(ticks_df), load_time))
        )
        history_version = history.version()
        load_id = LoadId(quarantine.root.uri, quarantine_version.number)
        notes = {quarantine.root.uri: (quarantine_version.folders, list(time_formats))}
        if staged.folders and not history_version.has(load_id):
            if history.publish(
                staged, history_version, load=load_id, notes=notes, may_race=True
            ):
                recovered_folders = staged.folders
                _rewrite_quarantine(ticks_df, quarantine, quarantine_version.folders)
    refresh_snapshot(history, snapshot, load_time)
    return history.read(recovered_folders)


def reload_closes(
    quarantine: Table, daily: Table, date_formats: Sequence[str]
) -> DataFrame:
    """Load quarantined closes that are valid under ``date_formats`` and return those with new keys.

    An interrupted run is safe to retry because existing keys are skipped.
    """
    folders = quarantine.version().folders
    with cached(
        _parse_closes(_read_quarantined_rows(quarantine, folders), date_formats)
    ) as closes_df:
        recovered_folders = _append_new_closes(closes_df, daily)
        if not filter_valid(closes_df).isEmpty():
            _rewrite_quarantine(closes_df, quarantine, folders)
    return daily.read(recovered_folders)


def _parse_ticks(raw_df: DataFrame, formats: Sequence[str]) -> DataFrame:
    ticks_df = raw_df.select(*schemas.TICK_COLUMNS, struct("*").alias("original"))
    return _keep_original_if_rejected(cast_ticks(ticks_df, formats))


def _parse_closes(raw_df: DataFrame, formats: Sequence[str]) -> DataFrame:
    closes_df = raw_df.select(
        "company", "price_date", "close_price", struct("*").alias("original")
    )
    return _keep_original_if_rejected(
        type_closes(closes_df, formats).drop("price_date")
    )


def _keep_original_if_rejected(typed_df: DataFrame) -> DataFrame:
    return typed_df.withColumn("original", when(isnotnull("fault"), col("original")))


def _get_rejected_rows(typed_df: DataFrame) -> DataFrame:
    return typed_df.filter(isnotnull("fault")).select(
        "original.*", col("fault").alias("reason")
    )


def _read_quarantined_rows(quarantine: Table, folders: Sequence[str]) -> DataFrame:
    return quarantine.read(folders).drop("reason")


def _rewrite_quarantine(
    typed_df: DataFrame, quarantine: Table, folders: Sequence[str]
) -> None:
    quarantine.replace(
        quarantine.balanced(_get_rejected_rows(typed_df)), folders, may_race=True
    )


def _append_new_closes(typed_df: DataFrame, daily: Table) -> list[str]:
    version = daily.version()
    new_closes_df = get_new_closes(filter_valid(typed_df), daily.read(version.folders))
    return daily.append(to_daily_rows(new_closes_df), checked_against=version)
