"""Keep the snapshot of each symbol's latest price in sync with the history."""

from datetime import datetime

from pyspark.sql import DataFrame

from pricelake.errors import TableConflictError
from pricelake.functions.times import time_literal
from pricelake.operators.latest import (
    is_in_correct_partition,
    latest_prices,
    get_latest_ticks,
)
from pricelake.schemas import TICK_COLUMNS
from pricelake.sources.table import LoadId, Table, TableVersion

# Commit metadata key for the history version that the snapshot reflects, if known.
_HISTORY_VERSION_KEY = "history_version"


def rebuild_snapshot(history: DataFrame, snapshot: Table, load_time: datetime) -> None:
    """Overwrite the snapshot with the latest prices from the given history rows."""
    snapshot.replace(
        _with_load_timestamp(latest_prices(history), load_time),
        notes={_HISTORY_VERSION_KEY: None},
    )


def upsert_snapshot(
    ticks: DataFrame, snapshot: Table, load_time: datetime, load: LoadId | None = None
) -> None:
    """Upsert clean ticks into the snapshot. Late or duplicate ticks never replace a newer price."""
    latest_df = _with_load_timestamp(
        _merge_latest_ticks(snapshot.read(), ticks), load_time
    )
    snapshot.replace(latest_df, load=load, notes={_HISTORY_VERSION_KEY: None})


def refresh_snapshot(history: Table, snapshot: Table, load_time: datetime) -> None:
    """Refresh the snapshot to the current history version, incrementally where possible.

    If rows were only appended, compacted or archived since the last refresh, only the appended rows
    are read, so the cost scales with the load rather than the table. This also completes a load
    that failed before updating the snapshot. Any other rewrite triggers a full rebuild.

    Concurrent refreshes are safe. On a commit conflict, the refresh retries from the newly
    committed snapshot, so an older snapshot never replaces a newer one.
    """
    while True:
        snapshot_version = snapshot.version()
        history_version = history.version()
        last_synced_version = snapshot_version.notes.get(_HISTORY_VERSION_KEY)
        if last_synced_version == history_version.number or not history_version.number:
            return
        appended_folders = _get_folders_appended_since(
            history, last_synced_version, history_version
        )
        if appended_folders is None:
            latest_df = latest_prices(history.read(history_version.folders))
        else:
            ticks_df = history.read(appended_folders).filter(is_in_correct_partition())
            latest_df = _merge_latest_ticks(
                snapshot.read(snapshot_version.folders), ticks_df
            )
        staged = snapshot.stage(_with_load_timestamp(latest_df, load_time))
        try:
            snapshot.publish(
                staged,
                snapshot_version,
                snapshot_version.folders,
                notes={_HISTORY_VERSION_KEY: history_version.number},
            )
            return
        except TableConflictError:
            if snapshot.version().number == snapshot_version.number:
                raise


def _get_folders_appended_since(
    history: Table, since_version: int | None, current_version: TableVersion
) -> list[str] | None:
    """Return the folders appended after ``since_version``, or None if a full rebuild is needed."""
    if since_version is None or since_version > current_version.number:
        return None
    folders = []
    for version in history.versions(since_version, current_version):
        if version.change == "rewrite":
            return None
        folders += version.added if version.change == "append" else []
    replaced_folders = set(folders).difference(current_version.folders)
    return folders if all(map(history.root.exists, replaced_folders)) else None


def _merge_latest_ticks(latest_df: DataFrame, ticks: DataFrame) -> DataFrame:
    return get_latest_ticks(
        latest_df.select(*TICK_COLUMNS).unionByName(ticks.select(*TICK_COLUMNS))
    )


def _with_load_timestamp(latest_df: DataFrame, load_time: datetime) -> DataFrame:
    return latest_df.withColumn("etl_loading_ts", time_literal(load_time))
