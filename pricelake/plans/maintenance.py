"""Maintenance jobs for the tick history: compaction, deduplication, repair, archival and rollback.

Each job writes new files alongside the old ones and then commits them atomically. Readers never
see missing or duplicated rows, loads can run concurrently, and an interrupted job is safe to rerun.
"""

import logging
import math
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from pricelake.errors import RowCountError
from pricelake.functions.times import time_literal
from pricelake.operators.keys import join_null_safe
from pricelake.operators.latest import is_in_correct_partition
from pricelake.plans.snapshot import refresh_snapshot
from pricelake.schemas import TICK_COLUMNS
from pricelake.session import cached, checkpoint_reliably
from pricelake.sources.table import LoadId, Table, get_partition_values

TARGET_FILE_BYTES = 128 * 1024 * 1024
ROWS_PER_RUN = 1_000_000

_log = logging.getLogger(__name__)


class CompactionResult(NamedTuple):
    """File counts for one partition before and after compaction."""

    partition: str
    files_before: int
    files_after: int


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    symbol_col: str = "symbol",
    time_col: str = "produced_at",
) -> list[CompactionResult]:
    """Compact each partition's small files to about ``target_bytes`` without changing the data.

    Folders whose files average at least half that size are skipped, so a routine run rewrites only
    recent loads. Each new file covers one range of ``time_col`` and is sorted by ``symbol_col``.
    Files with more than `ROWS_PER_RUN` rows consist of sorted runs of about that many rows.
    """
    results = []
    for partition in get_partition_values(table.version().folders):
        version = table.version()
        usage = {
            folder: table.root.usage(folder)
            for folder in version.folders_of([partition])
        }
        folders = [
            name
            for name, (count, size) in usage.items()
            if size < count * target_bytes / 2
        ]
        files_before = files_after = sum(stats.files for stats in usage.values())
        num_small_files = sum(usage[folder].files for folder in folders)
        num_target_files = math.ceil(
            sum(usage[folder].size for folder in folders) / target_bytes
        )
        if num_target_files < num_small_files:
            df = table.read(folders)
            count = df.count()
            order = [*table.partition_columns, symbol_col, time_col]
            staged = table.stage(
                _partition_into_sorted_runs(
                    df, count, num_target_files, time_col, order
                )
            )
            _check_row_count(table.read(staged.folders), count)
            table.publish(staged, version, folders, may_race=True, tidy=True)
            files_after += (
                sum(table.root.usage(folder).files for folder in staged.folders)
                - num_small_files
            )
        results.append(CompactionResult(partition, files_before, files_after))
        _log.info("%s", results[-1])
    return results


def _partition_into_sorted_runs(
    df: DataFrame, count: int, num_files: int, time_col: str, order: list[str]
) -> DataFrame:
    """Range-partition rows by time into ``num_files`` partitions of independently sorted runs.

    A file's rows take many times its size in memory, so the write task only concatenates the runs.
    """
    runs_per_file = max(1, math.ceil(count / num_files / ROWS_PER_RUN))
    # Salt by source file and row index to spread a heavily skewed timestamp across runs.
    salt = xxhash64("_metadata.file_path", "_metadata.row_index")
    sorted_df = df.repartitionByRange(
        num_files * runs_per_file, time_col, salt
    ).sortWithinPartitions(*order)
    if runs_per_file == 1:
        return sorted_df
    numbered_df = sorted_df.withColumn(
        "_file_no", (spark_partition_id() / runs_per_file).cast("int")
    )
    return numbered_df.repartitionById(num_files, "_file_no").drop("_file_no")


def dedupe_history(history: Table) -> None:
    """Deduplicate ticks, keeping the earliest loaded row in its event-year partition.

    The ``copies`` column records how many times each tick occurred.
    """
    folders = history.version().folders
    df = history.read(folders)
    copies = coalesce("copies", lit(1)) if "copies" in df.columns else lit(1)
    known_cols = {*TICK_COLUMNS, "etl_loading_ts", "p_year", "copies"}
    deduped_df = df.groupBy(*TICK_COLUMNS).agg(
        F.min("etl_loading_ts").alias("etl_loading_ts"),
        year("produced_at").alias("p_year"),
        F.sum(copies).alias("copies"),
        *(
            min_by(c, "etl_loading_ts").alias(c)
            for c in df.columns
            if c not in known_cols
        ),
    )
    history.replace(deduped_df, folders, may_race=True)


def repair_year_partitions(history: Table) -> DataFrame:
    """Move rows to their event-year partition, rewriting only folders with misplaced rows.

    Return ``rows_before``, ``moved_out`` and ``moved_in`` for each ``p_year``.
    """
    event_year = year("produced_at")
    group_cols = ["folder", "p_year", event_year.alias("event_year")]
    counts_df = checkpoint_reliably(
        history.read_with_folder().groupBy(group_cols).count()
    )
    is_misplaced = col("p_year") != col("event_year")
    if folders := _folders(counts_df.filter(is_misplaced)):
        repaired_df = history.read(folders).withColumn("p_year", event_year)
        history.replace(repaired_df, folders, may_race=True)

    moved_count = when(is_misplaced, col("count"))
    moved_out_df = counts_df.select(
        "p_year", col("count").alias("rows_before"), moved_count.alias("moved_out")
    )
    moved_in_df = counts_df.select(
        col("event_year").alias("p_year"), moved_count.alias("moved_in")
    )
    totals = (
        zeroifnull(F.sum(c)).alias(c) for c in ("rows_before", "moved_out", "moved_in")
    )
    return (
        moved_out_df.unionByName(moved_in_df, allowMissingColumns=True)
        .groupBy("p_year")
        .agg(*totals)
    )


def archive_old_ticks(history: Table, archive: Table, cutoff: datetime) -> None:
    """Move ticks produced before ``cutoff`` to ``archive``, except each symbol's latest.

    Retaining the latest ticks means the history still yields the same snapshot. Rows are committed
    to the archive before they are deleted from the history. If a run fails between the two commits,
    the next run rolls back the orphaned archive write.
    """
    history_version = history.version()
    archive_version = archive.version()
    last_load_number, last_archived_folders = archive_version.notes.get(
        history.root.uri, (0, [])
    )
    orphaned_folders = (
        []
        if history_version.has(LoadId(archive.root.uri, last_load_number))
        else last_archived_folders
    )

    is_old = col("produced_at") < time_literal(cutoff)
    tick = struct("produced_at", "price", "p_year")
    by_folder = history.read_with_folder(history_version.folders).groupBy(
        "symbol", "folder"
    )
    bounds_df = checkpoint_reliably(
        by_folder.agg(
            F.max(when(is_in_correct_partition(), tick)).alias("latest"),
            F.min(when(is_old, tick)).alias("first_old"),
            F.max(when(is_old, tick)).alias("last_old"),
        )
    )
    latest_df = bounds_df.groupBy("symbol").agg(F.max("latest").alias("spared"))
    retained_df = latest_df.filter(col("spared.produced_at") < time_literal(cutoff))
    all_old_retained = expr("first_old <=> spared AND last_old <=> spared")
    candidates_df = join_null_safe(
        bounds_df.filter(isnotnull("first_old")), retained_df, ["symbol"], "left"
    )
    folders = _folders(candidates_df.filter(~all_old_retained))
    if not folders and not orphaned_folders:
        return

    affected_df = join_null_safe(history.read(folders), retained_df, ["symbol"], "left")
    should_archive = is_old & ~tick.eqNullSafe(col("spared"))
    with cached(
        affected_df.withColumn("moves", should_archive).drop("spared")
    ) as flagged_df:
        staged_archive = archive.stage(flagged_df.filter("moves").drop("moves"))
        staged_history = history.stage(flagged_df.filter("NOT moves").drop("moves"))

    load_id = LoadId(archive.root.uri, archive_version.number + 1)
    notes = {history.root.uri: (load_id.number, staged_archive.folders)}
    archive.publish(staged_archive, archive_version, orphaned_folders, notes=notes)
    history.publish(
        staged_history, history_version, folders, load=load_id, may_race=True, tidy=True
    )


def roll_back_loads(
    history: Table, snapshot: Table, start: datetime, end: datetime, load_time: datetime
) -> DataFrame:
    """Delete the rows loaded in ``[start, end)`` and rebuild the snapshot without them.

    Only folders containing those rows are rewritten. Return ``removed_rows`` for each symbol.
    """
    loaded_at = col("etl_loading_ts")
    in_rollback_range = (loaded_at >= time_literal(start)) & (
        loaded_at < time_literal(end)
    )
    rollback_df = history.read_with_folder().filter(in_rollback_range)
    removed_counts_df = checkpoint_reliably(
        rollback_df.groupBy("symbol", "folder").count()
    )
    if folders := _folders(removed_counts_df):
        history.replace(
            history.read(folders).filter(~in_rollback_range), folders, may_race=True
        )
    refresh_snapshot(history, snapshot, load_time)
    return removed_counts_df.groupBy("symbol").agg(F.sum("count").alias("removed_rows"))


def _folders(df: DataFrame) -> list[str]:
    return [folder for (folder,) in df.select("folder").distinct().collect()]


def _check_row_count(written_df: DataFrame, expected: int) -> None:
    if (actual := written_df.count()) != expected:
        raise RowCountError(f"the new files hold {actual} rows instead of {expected}")
