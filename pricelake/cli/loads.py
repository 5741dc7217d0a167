"""Commands for batch loading closes and ticks."""

import json
import sys
from argparse import Namespace
from typing import Any

from pricelake import handlers, schemas
from pricelake.cli.command import (
    DATE_FORMAT_OPTION,
    LAKE_OPTIONS,
    LAYOUT_OPTION,
    PARSERS,
    PREFIX_OPTION,
    command,
    open_lake,
    option,
)
from pricelake.functions.times import utc_now
from pricelake.plans import corrections, daily_load, quarantine, tick_load
from pricelake.plans.snapshot import refresh_snapshot
from pricelake.session import build_session
from pricelake.sources.objects import make_bucket_store
from pricelake.sources.table import LoadId

_TICK_HANDLERS = {
    "tick-notification": handlers.on_tick_notification,
    "tick-messages": handlers.on_tick_messages,
}
_PATHS_OPTION = option("paths", "files or folders", nargs="+")
_FEED_OPTION = option("feed", "which kind of rows", choices=["ticks", "daily"])
_QUARANTINE_OPTION = option(
    "--quarantine", "folder of the table of rejected rows", required=True
)
_STRICT_OPTION = option(
    "--strict", "load nothing if any value is unparseable", action="store_true"
)
_LOAD_ID_OPTION = option(
    "--load-id", "name of the load, which makes running it again harmless"
)


@command("load-daily", _PATHS_OPTION, *LAKE_OPTIONS, _STRICT_OPTION, DATE_FORMAT_OPTION)
def _load_daily(args: Namespace) -> Any:
    """Load CSV files of closes, appending only rows with new keys."""
    return daily_load.load_daily_files(
        args.paths, open_lake(args).daily, strict=args.strict, date_formats=args.formats
    )


@command(
    "load-ticks",
    _PATHS_OPTION,
    *LAKE_OPTIONS,
    LAYOUT_OPTION,
    _STRICT_OPTION,
    _LOAD_ID_OPTION,
    DATE_FORMAT_OPTION,
)
def _load_ticks(args: Namespace) -> Any:
    """Load JSON-lines files of ticks into the history, and refresh the latest prices."""
    lake = open_lake(args)
    return tick_load.load_tick_files(
        args.paths,
        lake.history,
        lake.snapshot,
        load=LoadId(args.load_id) if args.load_id else None,
        parse=PARSERS[args.layout],
        strict=args.strict,
        time_formats=args.formats,
    )


@command(
    "handle",
    option(
        "kind", "what the event is", choices=["daily-notification", *_TICK_HANDLERS]
    ),
    *LAKE_OPTIONS,
    PREFIX_OPTION,
    LAYOUT_OPTION,
    DATE_FORMAT_OPTION,
)
def _handle_event(args: Namespace) -> Any:
    """Load the files referenced by a JSON event read from standard input."""
    handler_args = (
        json.load(sys.stdin),
        open_lake(args),
        make_bucket_store(args.prefix),
        args.formats,
    )
    if args.kind in _TICK_HANDLERS:
        return _TICK_HANDLERS[args.kind](*handler_args, PARSERS[args.layout])
    return handlers.on_daily_notification(*handler_args)


@command(
    "load-raw",
    _FEED_OPTION,
    option("batches", "Parquet table of raw rows in numbered batches"),
    _QUARANTINE_OPTION,
    *LAKE_OPTIONS,
    _LOAD_ID_OPTION,
    DATE_FORMAT_OPTION,
)
def _load_raw(args: Namespace) -> None:
    """Load raw ticks or closes, and write rejected rows to a quarantine table."""
    spark = build_session()
    lake = open_lake(args)
    now = utc_now()
    load_id = LoadId(args.load_id) if args.load_id else None
    if args.feed == "ticks":
        raw_df = spark.read.schema(schemas.RAW_TICKS_SCHEMA).parquet(args.batches)
        quarantine_table = quarantine.tick_quarantine_table(spark, args.quarantine)
        quarantine.load_ticks_with_quarantine(
            raw_df, lake.history, quarantine_table, now, load_id, args.formats
        )
        refresh_snapshot(lake.history, lake.snapshot, now)
    else:
        raw_df = spark.read.schema(schemas.RAW_DAILY_SCHEMA).parquet(args.batches)
        quarantine_table = quarantine.daily_quarantine_table(spark, args.quarantine)
        quarantine.load_daily_with_quarantine(
            raw_df, lake.daily, quarantine_table, load_id, args.formats
        )


@command("reload", _FEED_OPTION, _QUARANTINE_OPTION, *LAKE_OPTIONS, DATE_FORMAT_OPTION)
def _reload_quarantined(args: Namespace) -> Any:
    """Reprocess quarantined rows with additional date formats, and load those now valid."""
    spark, lake = build_session(), open_lake(args)
    if args.feed == "ticks":
        quarantine_table = quarantine.tick_quarantine_table(spark, args.quarantine)
        appended_rows = quarantine.reload_ticks(
            quarantine_table, lake.history, lake.snapshot, utc_now(), args.formats
        )
    else:
        quarantine_table = quarantine.daily_quarantine_table(spark, args.quarantine)
        appended_rows = quarantine.reload_closes(
            quarantine_table, lake.daily, args.formats
        )
    return {
        "records_appended": appended_rows.count(),
        "still_quarantined": quarantine_table.read().count(),
    }


@command(
    "correct",
    option("batches", "Parquet table of raw closes in numbered batches"),
    *LAKE_OPTIONS,
)
def _upsert_corrections(args: Namespace) -> None:
    """Upsert raw closes into the daily table, replacing existing prices with corrections."""
    raw_df = build_session().read.schema(schemas.RAW_DAILY_SCHEMA).parquet(args.batches)
    corrections.upsert_daily(raw_df, open_lake(args).daily)


@command("backfill", *LAKE_OPTIONS)
def _backfill(args: Namespace) -> Any:
    """Backfill missing daily closes from the last tick of each day."""
    lake = open_lake(args)
    return {
        "records_appended": corrections.backfill_daily(
            lake.history.read(), lake.daily
        ).count()
    }
