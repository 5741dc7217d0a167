"""Tick ingestion: clean ticks, append them to the history and refresh the snapshot.

Ticks have no unique key, so duplicate and late-arriving ticks are all appended. Pass a `LoadId` to
make a load idempotent: the history commits each ID once, and a rerun only completes the snapshot
refresh. Any number of loads can run concurrently.
"""

import time
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from pricelake import schemas
from pricelake.functions.times import utc_now
from pricelake.operators.cleaning import to_history_rows, cast_ticks, filter_valid
from pricelake.operators.deliveries import (
    filter_accepted_batches,
    validate_batches,
    tick_report,
)
from pricelake.operators.reports import (
    FAILED,
    LoadReport,
    count_valid,
    finish_load,
    quality_counts,
    raise_on_invalid_rows,
)
from pricelake.plans.snapshot import refresh_snapshot
from pricelake.session import cached, checkpoint_reliably
from pricelake.sources.table import LoadId, Table
from pricelake.sources.tick_files import (
    TickParser,
    list_input_files,
    parse_ticks,
    read_tick_lines,
)


def load_tick_files(
    paths: Sequence[str],
    history: Table,
    snapshot: Table,
    load_time: datetime | None = None,
    load: LoadId | None = None,
    parse: TickParser = parse_ticks,
    strict: bool = False,
    time_formats: Sequence[str] = (),
) -> LoadReport:
    """Ingest JSON Lines files or folders as a single load, creating any missing tables.

    Both tables are opened first, so an unreadable table fails the load before anything is written.
    """
    history.probe()
    snapshot.probe()
    raw_df = parse(read_tick_lines(history.spark, paths))
    return load_ticks(
        raw_df, history, snapshot, load_time or utc_now(), load, strict, time_formats
    )


def load_ticks(
    raw_df: DataFrame,
    history: Table,
    snapshot: Table,
    load_time: datetime,
    load: LoadId | None = None,
    strict: bool = False,
    time_formats: Sequence[str] = (),
) -> LoadReport:
    """Append raw ticks to the history, then refresh the snapshot. Empty input is a no-op."""
    start_time = time.monotonic()
    report = append_ticks(raw_df, history, load_time, load, strict, time_formats)
    if report.ingested:
        refresh_snapshot(history, snapshot, load_time)
    return replace(report, duration_seconds=round(time.monotonic() - start_time))


def append_ticks(
    raw_df: DataFrame,
    history: Table,
    load_time: datetime,
    load: LoadId | None = None,
    strict: bool = False,
    time_formats: Sequence[str] = (),
) -> LoadReport:
    """Append valid ticks to the history, including the ``extra_fields`` column if present.

    The input is parsed once. Rows are counted in the write stage, where task retries aren't
    double-counted. A ``strict`` load fails if any tick is invalid. Timestamps are parsed as ISO,
    falling back to ``time_formats``.
    """
    start_time = time.monotonic()
    version = history.version()
    typed_df = cast_ticks(raw_df, time_formats)
    if version.has(load) or raw_df.isEmpty():
        return finish_load(
            typed_df.agg(*quality_counts()).first().asDict(), 0, start_time
        )

    metrics = Observation()
    extra_cols = ["extra_fields"] if "extra_fields" in raw_df.columns else []
    history_df = to_history_rows(typed_df, load_time, "fault", *extra_cols)
    observed_df = history.balanced(history_df).observe(metrics, *quality_counts())
    staged = history.stage(filter_valid(observed_df))
    if strict and count_valid(metrics.get) < metrics.get["ingested"]:
        history.refuse(staged)
        raise_on_invalid_rows(metrics.get)
    committed = staged.folders and history.publish(
        staged, version, load=load, may_race=True
    )
    return finish_load(
        metrics.get, count_valid(metrics.get) if committed else 0, start_time
    )


def load_concurrently(
    batches: Mapping[str, DataFrame],
    history: Table,
    snapshot: Table,
    load_time: datetime | None = None,
    max_loaders: int = 4,
    time_formats: Sequence[str] = (),
) -> dict[str, LoadReport]:
    """Load named batches of raw ticks, up to ``max_loaders`` at a time; return a report for each.

    Loaders coordinate only through the tables' version files, as separate applications would. Each
    name is used as the load ID, so retrying the call after a failure loads only missing batches.
    """

    def load_batch(name: str) -> LoadReport:
        raw_df = batches[name]
        batch_time = load_time or utc_now()
        return load_ticks(
            raw_df,
            history,
            snapshot,
            batch_time,
            LoadId(name),
            time_formats=time_formats,
        )

    with ThreadPoolExecutor(max_loaders) as pool:
        return dict(zip(batches, pool.map(load_batch, batches)))


def load_each_file(
    paths: Sequence[str], history: Table, snapshot: Table, load_time: datetime
) -> DataFrame:
    """Load multiple files together and report on each ``file_path`` as if loaded separately."""
    lines_df = read_tick_lines(history.spark, paths)
    ticks_df = cast_ticks(parse_ticks(lines_df)).select(
        "file_path", *schemas.TICK_COLUMNS, "fault"
    )
    with cached(ticks_df) as typed_df:
        report_df = checkpoint_reliably(
            tick_report(typed_df, ["file_path"], list_input_files(lines_df))
        )
        history.append(to_history_rows(filter_valid(typed_df), load_time))
    refresh_snapshot(history, snapshot, load_time)
    return report_df


def rejected_batches_table(spark: SparkSession, path: str) -> Table:
    """Return the table at ``path`` that records batches rejected by the strict load."""
    schema = "batch_id bigint, received_at timestamp_ntz, ingested bigint, first_bad_line bigint"
    return Table(spark, path, schema)


def load_ticks_strict(
    raw_df: DataFrame,
    history: Table,
    rejected_batches: Table,
    load_time: datetime,
    load: LoadId | None = None,
) -> None:
    """Append batches in which every row is valid, and record the rest in ``rejected_batches``."""
    with cached(cast_ticks(raw_df)) as typed_df:
        batch_status_df = checkpoint_reliably(validate_batches(typed_df))
        rejected_batches.append(
            batch_status_df.filter(col("status") == FAILED).drop("status"), load
        )
        history.append(
            to_history_rows(
                filter_accepted_batches(typed_df, batch_status_df), load_time
            ),
            load,
        )
