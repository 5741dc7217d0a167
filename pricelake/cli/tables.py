"""Commands for creating and maintaining the lake's tables."""

from argparse import Namespace
from collections.abc import Callable
from datetime import datetime, timedelta
from typing import Any

from pricelake.cli.command import LAKE_OPTIONS, command, open_lake, option
from pricelake.functions.times import utc_now
from pricelake.lake import (
    DAILY_TABLE_NAME,
    HISTORY_TABLE_NAME,
    SNAPSHOT_TABLE_NAME,
    history_table,
)
from pricelake.plans import maintenance, retirement
from pricelake.plans.snapshot import refresh_snapshot
from pricelake.schemas import DAILY_KEY
from pricelake.session import build_session

_CLEANUP_OPTIONS = (
    option(
        "--table",
        "only this table",
        choices=[DAILY_TABLE_NAME, HISTORY_TABLE_NAME, SNAPSHOT_TABLE_NAME],
    ),
    option(
        "--idle-hours",
        "after how long without change an unpublished write counts as abandoned",
        type=float,
        default=retirement.ABANDONED_AFTER / timedelta(hours=1),
    ),
)


@command(
    "init",
    *LAKE_OPTIONS,
    option("--daily", "existing Parquet table of closes to start from"),
    option("--history", "existing Parquet table of ticks to start from"),
)
def _init(args: Namespace) -> None:
    """Create the three tables, empty or from existing Parquet tables."""
    lake, spark = open_lake(args), build_session()
    for table, source_path in ((lake.daily, args.daily), (lake.history, args.history)):
        empty_df = table.read([])
        table.import_rows(
            spark.read.schema(empty_df.schema).parquet(source_path)
            if source_path
            else empty_df
        )
    refresh_snapshot(lake.history, lake.snapshot, utc_now())


@command(
    "register",
    LAKE_OPTIONS[0],
    option("--database", "database for the views", required=True),
)
def _register(args: Namespace) -> None:
    """Check that the three tables exist, and create a view of each in a database."""
    open_lake(args).register()


@command("refresh-snapshot", *LAKE_OPTIONS)
def _refresh(args: Namespace) -> None:
    """Refresh the latest prices from the current history."""
    lake = open_lake(args)
    refresh_snapshot(lake.history, lake.snapshot, utc_now())


@command(
    "compact",
    *LAKE_OPTIONS,
    option("--target-mb", "file size to aim at", type=int, default=128),
)
def _compact(args: Namespace) -> Any:
    """Compact small files in each year partition of the history and daily tables."""
    lake = open_lake(args)
    target_bytes = args.target_mb * 1024 * 1024
    reports_by_table = {
        "history": maintenance.compact(lake.history, target_bytes),
        "daily": maintenance.compact(lake.daily, target_bytes, *DAILY_KEY),
    }
    return {
        table: [year_stats._asdict() for year_stats in report]
        for table, report in reports_by_table.items()
    }


@command("dedupe", *LAKE_OPTIONS)
def _dedupe(args: Namespace) -> None:
    """Deduplicate the history, rewriting it with one row per distinct tick."""
    maintenance.dedupe_history(open_lake(args).history)
    _refresh.run(args)


@command("repair", *LAKE_OPTIONS)
def _repair_partitions(args: Namespace) -> Any:
    """Move misplaced history rows to the correct year partition."""
    report = maintenance.repair_year_partitions(open_lake(args).history)
    _refresh.run(args)
    return [row.asDict() for row in report.orderBy("p_year").collect()]


@command(
    "archive",
    option("archive", "folder of the archive table"),
    option(
        "--before", "event time to cut at", type=datetime.fromisoformat, required=True
    ),
    *LAKE_OPTIONS,
)
def _archive(args: Namespace) -> None:
    """Move old ticks from the history to an archive table, keeping each symbol's latest tick."""
    archive_table = history_table(build_session(), args.archive)
    maintenance.archive_old_ticks(open_lake(args).history, archive_table, args.before)


@command(
    "roll-back",
    option(
        "--since",
        "first load time to take back",
        type=datetime.fromisoformat,
        required=True,
    ),
    option(
        "--until",
        "first load time to keep again",
        type=datetime.fromisoformat,
        required=True,
    ),
    *LAKE_OPTIONS,
)
def _roll_back(args: Namespace) -> Any:
    """Roll back the tick loads in a time range from the history and the latest prices."""
    lake = open_lake(args)
    time_range = (args.since, args.until)
    report = maintenance.roll_back_loads(
        lake.history, lake.snapshot, *time_range, utc_now()
    )
    return (
        report.selectExpr("zeroifnull(sum(removed_rows)) AS removed_rows")
        .first()
        .asDict()
    )


@command("unused", *LAKE_OPTIONS, *_CLEANUP_OPTIONS)
def _list_unused_folders(args: Namespace) -> Any:
    """List unused folders left by superseded, rejected and abandoned writes."""
    return _run_per_table(args, retirement.dead_folders)


@command("retire", *LAKE_OPTIONS, *_CLEANUP_OPTIONS)
def _retire_unused_folders(args: Namespace) -> Any:
    """Move unused folders to <table>_retired, so plain Parquet readers see only current data."""
    return _run_per_table(args, retirement.retire_dead_folders)


def _run_per_table(
    args: Namespace, job: Callable[..., list[retirement.DeadFolder]]
) -> Any:
    return {
        name: [
            folder._asdict() for folder in job(table, timedelta(hours=args.idle_hours))
        ]
        for name, table in open_lake(args).tables.items()
        if args.table in (None, name)
    }
