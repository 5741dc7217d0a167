"""Run the daily and tick loads as streaming jobs."""

from collections.abc import Callable, Sequence
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, isnull, to_date
from pyspark.sql.streaming import StreamingQuery

from pricelake.functions.times import is_in_dates, utc_now
from pricelake.operators.cleaning import to_history_rows, clean_ticks
from pricelake.operators.keys import prune_to_candidates, filter_new_records
from pricelake.operators.reports import LoadReport
from pricelake.plans.daily_load import BY_FILE_TIME, load_daily, load_daily_files
from pricelake.plans.snapshot import upsert_snapshot
from pricelake.plans.tick_load import append_ticks, load_ticks
from pricelake.schemas import TICK_COLUMNS
from pricelake.session import cached
from pricelake.sources.daily_files import (
    SMALL_FILE_BYTES,
    parse_daily_files,
    read_daily_files,
    watch_daily_files,
)
from pricelake.sources.folders import escape_glob
from pricelake.sources.table import LoadId, Table, TableVersion
from pricelake.sources.tick_files import TickParser, parse_ticks, watch_tick_lines
from pricelake.streaming.schedule import Schedule

MAX_FILES_PER_LOAD = 10_000

# Callback invoked with each load's report. Reports are logged regardless of the callback.
ReportListener = Callable[[LoadReport], object]


def stream_daily_files(
    folder: str,
    daily: Table,
    schedule: Schedule,
    max_files: int | None = None,
    order: Sequence[str] = BY_FILE_TIME,
    on_report: ReportListener = lambda report: None,
    date_formats: Sequence[str] = (),
) -> StreamingQuery:
    """Run the daily load on the CSV files that arrive in ``folder``.

    By default, all new files are processed in one load. Small files are inlined in the stream, so
    only the paths of large or compressed files are collected to the driver. Replays are idempotent
    because their keys already exist in the table.

    Spark's rate limiting orders files with equal timestamps arbitrarily. All paths are therefore
    sorted here when ``max_files`` is set or more than `MAX_FILES_PER_LOAD` files are read by path.
    """

    def load_in_chunks(files: DataFrame) -> None:
        sorted_files = (
            files.orderBy(*order, "file_path").select("path").toLocalIterator()
        )
        remaining_paths = (escape_glob(file.path) for file in sorted_files)
        while paths := list(islice(remaining_paths, max_files or MAX_FILES_PER_LOAD)):
            on_report(load_daily_files(paths, daily, order, date_formats=date_formats))

    def process_batch(batch_df: DataFrame, _: LoadId) -> None:
        # Rebalance: the scan creates a task per few files, however small. Later stages need far fewer.
        with cached(batch_df.hint("rebalance")) as files:
            has_text = isnotnull("file_text")
            inline_count, path_only_count = files.agg(
                count_if(has_text), count_if(~has_text)
            ).first()
            if max_files or not inline_count or path_only_count > MAX_FILES_PER_LOAD:
                return load_in_chunks(files)
            raw_df = parse_daily_files(files.filter(has_text).drop("path"))
            if path_only_count:
                path_rows = files.filter(~has_text).select("path").collect()
                paths = [escape_glob(path) for (path,) in path_rows]
                raw_df = raw_df.unionByName(read_daily_files(files.sparkSession, paths))
            on_report(load_daily(raw_df, daily, order, date_formats=date_formats))

    file_stream = watch_daily_files(
        daily.spark, folder, 0 if max_files else SMALL_FILE_BYTES
    )
    return schedule.for_each_batch(file_stream, process_batch)


def stream_tick_files(
    folder: str,
    history: Table,
    schedule: Schedule,
    snapshot: Table | None = None,
    max_files: int | None = None,
    parse: TickParser = parse_ticks,
    on_report: ReportListener = lambda report: None,
    time_formats: Sequence[str] = (),
) -> StreamingQuery:
    """Append each new JSON Lines file in ``folder`` once, and refresh ``snapshot`` if given."""

    def process_batch(lines: DataFrame, load_id: LoadId) -> None:
        raw_df, now = parse(lines), utc_now()
        if snapshot:
            on_report(
                load_ticks(
                    raw_df, history, snapshot, now, load_id, time_formats=time_formats
                )
            )
        else:
            on_report(
                append_ticks(raw_df, history, now, load_id, time_formats=time_formats)
            )

    return schedule.for_each_batch(
        watch_tick_lines(history.spark, folder, max_files), process_batch
    )


def stream_distinct_ticks(
    raw_df: DataFrame, history: Table, schedule: Schedule
) -> StreamingQuery:
    """Append new ticks, deduplicating against ``history`` however late a duplicate arrives.

    Spark supports Parquet data skipping on dates but not on ``timestamp_ntz``. Rows are therefore
    sorted by a derived ``event_day`` column, so a micro-batch reads only the files and pages for
    its own dates. Folders written by other jobs are rewritten in this layout when first seen.
    """
    event_day = to_date("produced_at")

    def cluster_by_event_day(df: DataFrame) -> DataFrame:
        with_event_day = df.withColumn("event_day", event_day)
        rebalanced = with_event_day.hint("rebalance", col("p_year"), col("event_day"))
        return rebalanced.sortWithinPartitions("p_year", "event_day")

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        version = history.version()
        if version.has(load_id):
            return
        if unclustered_folders := _find_folders_missing_event_day(history, version):
            staged = history.stage(
                cluster_by_event_day(history.read(unclustered_folders))
            )
            history.publish(
                staged, version, unclustered_folders, may_race=True, tidy=True
            )
            version = history.version()
        with cached(batch_df.distinct()) as ticks:
            days = [
                day
                for (day,) in ticks.select(event_day.cast("string"))
                .distinct()
                .collect()
            ]
            existing_ticks = _filter_by_event_days(history.read(version.folders), days)
            new_ticks = filter_new_records(
                ticks,
                prune_to_candidates(existing_ticks, ticks, TICK_COLUMNS, "produced_at"),
                TICK_COLUMNS,
            )
            history.publish(
                history.stage(
                    cluster_by_event_day(to_history_rows(new_ticks, utc_now()))
                ),
                version,
                load=load_id,
            )

    return schedule.for_each_batch(
        clean_ticks(raw_df).select(*TICK_COLUMNS), process_batch
    )


def _find_folders_missing_event_day(history: Table, version: TableVersion) -> list[str]:
    if "event_day" not in version.columns:
        return version.folders
    history_df = history.read_with_folder(version.folders)
    missing_event_day = history_df.filter(
        isnull("event_day") & isnotnull("produced_at")
    )
    return [
        folder for (folder,) in missing_event_day.select("folder").distinct().collect()
    ]


def _filter_by_event_days(df: DataFrame, days: Sequence[str]) -> DataFrame:
    if "event_day" not in df.columns:
        return df
    return df.filter(isnull("event_day") | is_in_dates("event_day", days))


def stream_latest_prices(
    raw_df: DataFrame, snapshot: Table, schedule: Schedule
) -> StreamingQuery:
    """Clean each micro-batch of ticks and upsert it into the snapshot, without reading history."""

    def process_batch(ticks: DataFrame, load_id: LoadId) -> None:
        if not snapshot.version().has(load_id):
            upsert_snapshot(ticks, snapshot, utc_now(), load_id)

    return schedule.for_each_batch(
        clean_ticks(raw_df).select(*TICK_COLUMNS), process_batch
    )
