"""Handlers for individual events delivered by an object store or a queue.

Each returns the load's counts, ``status`` and ``duration_seconds``. To process events in bulk, pass
them to `pricelake.plans.announced_loads` as a DataFrame instead.
"""

import json
import time
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from pricelake import schemas
from pricelake.functions.times import utc_now
from pricelake.lake import PriceLake
from pricelake.plans.announced_loads import (
    load_daily_from_notifications,
    load_ticks_from_queue,
)
from pricelake.sources.objects import FileStore
from pricelake.sources.tick_files import TickParser, parse_ticks

Event = Mapping[str, Any]


def on_daily_notification(
    event: Event, lake: PriceLake, store: FileStore, formats: Sequence[str] = ()
) -> dict[str, Any]:
    """Load the CSV files referenced by a file notification."""
    start_time = time.monotonic()
    row = (0, utc_now(), json.dumps(event))
    notifications_df = lake.daily.spark.createDataFrame(
        [row], schemas.NOTIFICATIONS_SCHEMA
    )
    report_df = load_daily_from_notifications(
        notifications_df, store, lake.daily, formats
    )
    return _build_response(report_df.drop("notification_id"), start_time)


def on_tick_notification(
    event: Event,
    lake: PriceLake,
    store: FileStore,
    formats: Sequence[str] = (),
    parse: TickParser = parse_ticks,
) -> dict[str, Any]:
    """Load the JSON Lines files referenced by a file notification."""
    return on_tick_messages(
        {"Records": [{"body": json.dumps(event)}]}, lake, store, formats, parse
    )


def on_tick_messages(
    event: Event,
    lake: PriceLake,
    store: FileStore,
    formats: Sequence[str] = (),
    parse: TickParser = parse_ticks,
) -> dict[str, Any]:
    """Load the files referenced by a batch of queue messages containing file notifications."""
    start_time, now = time.monotonic(), utc_now()
    messages = [
        (message.get("messageId"), message.get("body")) for message in event["Records"]
    ]
    envelopes_df = lake.history.spark.createDataFrame(
        [(0, now, messages)], schemas.ENVELOPES_SCHEMA
    )
    report_df = load_ticks_from_queue(
        envelopes_df,
        store,
        lake.history,
        lake.snapshot,
        now,
        parse=parse,
        time_formats=formats,
    )
    return _build_response(report_df.drop("envelope_id"), start_time)


def _build_response(report_df: DataFrame, start_time: float) -> dict[str, Any]:
    return report_df.first().asDict() | {
        "duration_seconds": round(time.monotonic() - start_time)
    }
