"""Commands for the keyed record stream and for streaming jobs."""

from argparse import Namespace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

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
from pricelake.lake import snapshot_table
from pricelake.plans.corrections import replay_missing_ticks
from pricelake.schemas import ENVELOPES_SCHEMA
from pricelake.session import batched_listing, build_session, driver_side_listing
from pricelake.sources import records
from pricelake.sources.objects import make_bucket_store
from pricelake.streaming import alerts, loads, summaries, transport
from pricelake.streaming.delivery_check import DeliveryCheck
from pricelake.streaming.queue_consumer import QueueConsumer
from pricelake.streaming.schedule import Schedule

_SUMMARIES = {
    "bars": summaries.LiveBars,
    "averages": summaries.SlidingAverages,
    "sessions": summaries.FeedSessions,
    "health": summaries.FeedHealth,
}
_STREAM_OPTIONS = (
    option("stream", "folder of the stream, or with --kafka its topic"),
    option("--kafka", "bootstrap servers"),
)
_TABLE_OPTION = option("table", "folder of the table to keep current")
_PERCENT_OPTION = option(
    "--percent", "largest move that raises no alert", type=int, default=10
)
_SCHEDULE_OPTIONS = (
    option(
        "--checkpoint", "folder in which the job remembers its progress", required=True
    ),
    option(
        "--every",
        "interval such as '1 minute'; without it, work off the backlog and stop",
    ),
)
_WATCH_OPTIONS = (
    option("folder", "staging folder"),
    option("--max-files", "most files in one batch", type=int, default=10_000),
)


@command(
    "watch-daily",
    *_WATCH_OPTIONS,
    *LAKE_OPTIONS,
    *_SCHEDULE_OPTIONS,
    DATE_FORMAT_OPTION,
)
def _watch_daily(args: Namespace) -> None:
    """Load CSV files of closes as they arrive."""
    daily_table = open_lake(args).daily
    with driver_side_listing(daily_table.spark, args.folder):
        query = loads.stream_daily_files(
            args.folder,
            daily_table,
            _build_schedule(args),
            args.max_files,
            date_formats=args.formats,
        )
        _await_queries(query)


@command(
    "watch-ticks",
    *_WATCH_OPTIONS,
    *LAKE_OPTIONS,
    *_SCHEDULE_OPTIONS,
    LAYOUT_OPTION,
    DATE_FORMAT_OPTION,
)
def _watch_ticks(args: Namespace) -> None:
    """Load JSON-lines files of ticks as they arrive, and refresh the latest prices."""
    lake = open_lake(args)
    parse_options = {"parse": PARSERS[args.layout], "time_formats": args.formats}
    with driver_side_listing(lake.history.spark, args.folder):
        query = loads.stream_tick_files(
            args.folder,
            lake.history,
            _build_schedule(args),
            lake.snapshot,
            args.max_files,
            **parse_options,
        )
        _await_queries(query)


@command(
    "consume-queue",
    option("envelopes", "folder in which batches of queue messages arrive as Parquet"),
    option(
        "folder",
        "folder for the outcomes, the dead letters and the list of loaded files",
    ),
    PREFIX_OPTION,
    *LAKE_OPTIONS,
    *_SCHEDULE_OPTIONS,
)
def _consume_queue(args: Namespace) -> None:
    """Load each tick file referenced in the queue once, and dead-letter invalid messages."""
    spark = build_session()
    lake = open_lake(args)
    store = make_bucket_store(args.prefix)
    envelopes = spark.readStream.schema(ENVELOPES_SCHEMA).parquet(args.envelopes)
    consumer = QueueConsumer(spark, args.folder)
    _await_queries(
        consumer.start(
            envelopes, store, lake.history, lake.snapshot, _build_schedule(args)
        )
    )


@command(
    "publish",
    option("ticks", "Parquet table with symbol, price and produced_at"),
    *_STREAM_OPTIONS,
    option("--no-newline", "end records without a line feed", action="store_true"),
)
def _publish(args: Namespace) -> Any:
    """Publish ticks as JSON records keyed by symbol."""
    ticks = build_session().read.parquet(args.ticks)
    return records.publish_ticks(ticks, _open_stream(args), not args.no_newline)


@command(
    "deliver",
    *_STREAM_OPTIONS,
    option("staging", "folder for the JSON-lines files"),
    option("--set-aside", "folder for records that aren't UTF-8", required=True),
    *_SCHEDULE_OPTIONS,
)
def _deliver(args: Namespace) -> None:
    """Write a stream's records to staging as JSON-lines files."""
    _await_queries(
        *transport.deliver_records(
            _read_stream(args), args.staging, args.set_aside, _build_schedule(args)
        )
    )


@command("peek", *_STREAM_OPTIONS)
def _peek(args: Namespace) -> None:
    """Show a stream's ten oldest records."""
    oldest_records = records.peek(_open_stream(args).read(build_session()))
    oldest_records.withColumn("value", records.decode_record_value()).show(
        truncate=False
    )


@command("replay", *_STREAM_OPTIONS, *LAKE_OPTIONS)
def _replay(args: Namespace) -> Any:
    """Append ticks that are retained in a stream but missing from the history."""
    lake = open_lake(args)
    retained_records = _open_stream(args).read(build_session())
    replay_report = replay_missing_ticks(
        retained_records, lake.history, lake.snapshot, utc_now()
    )
    return (
        replay_report.selectExpr("zeroifnull(sum(appended)) AS records_appended")
        .first()
        .asDict()
    )


@command(
    "summarise",
    option("kind", "summary", choices=_SUMMARIES),
    *_STREAM_OPTIONS,
    _TABLE_OPTION,
    *_SCHEDULE_OPTIONS,
)
def _summarise(args: Namespace) -> None:
    """Aggregate a stream into bars, moving averages, sessions or hourly feed health metrics."""
    summary = _SUMMARIES[args.kind](build_session(), args.table)
    _await_queries(
        summary.start(records.decode_records(_read_stream(args)), _build_schedule(args))
    )


@command(
    "band-alerts",
    *_STREAM_OPTIONS,
    _TABLE_OPTION,
    _PERCENT_OPTION,
    *LAKE_OPTIONS,
    *_SCHEDULE_OPTIONS,
)
def _run_band_alerts(args: Namespace) -> None:
    """Write an alert when a live tick's move from the previous close exceeds the threshold."""
    alert_table = alerts.get_band_alert_table(build_session(), args.table)
    daily_table = open_lake(args).daily
    _await_queries(
        alerts.stream_band_alerts(
            _read_stream(args),
            daily_table.read,
            alert_table,
            _build_schedule(args),
            args.percent,
        )
    )


@command(
    "jump-alerts", *_STREAM_OPTIONS, _TABLE_OPTION, _PERCENT_OPTION, *_SCHEDULE_OPTIONS
)
def _run_jump_alerts(args: Namespace) -> None:
    """Write an alert when a symbol's move between consecutive live ticks exceeds the threshold."""
    alert_table = alerts.get_jump_alert_table(build_session(), args.table)
    current_prices = snapshot_table(
        build_session(), f"{args.checkpoint}/current_prices"
    )
    _await_queries(
        alerts.stream_price_jumps(
            _read_stream(args),
            current_prices,
            alert_table,
            _build_schedule(args),
            args.percent,
        )
    )


@command(
    "check-delivery",
    *_STREAM_OPTIONS,
    option("folder", "folder for the verdicts"),
    *LAKE_OPTIONS,
    *_SCHEDULE_OPTIONS,
)
def _check_delivery(args: Namespace) -> None:
    """Track whether each record was loaded into the history within an hour."""
    delivery_check = DeliveryCheck(build_session(), args.folder)
    _await_queries(
        delivery_check.follow(
            _read_stream(args), open_lake(args).history, _build_schedule(args)
        )
    )


def _open_stream(args: Namespace) -> records.RecordStream:
    if args.kafka:
        return records.KafkaStream(args.stream, {"kafka.bootstrap.servers": args.kafka})
    return records.FolderStream(args.stream)


def _read_stream(args: Namespace) -> DataFrame:
    return _open_stream(args).read(build_session(), streaming=True)


def _build_schedule(args: Namespace) -> Schedule:
    return Schedule(args.checkpoint, args.every)


def _await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, and raise as soon as any of them fails."""
    active_queries = list(queries)
    with batched_listing(build_session()):
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
