"""Event-driven loads triggered by notifications and queue envelopes, with a status per request.

The number of Spark jobs is independent of the number of requests, and each file is read and parsed
once however often it is referenced. A request with any invalid or missing file loads nothing.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, struct, when

from pricelake.operators.cleaning import to_history_rows, cast_ticks, filter_valid
from pricelake.operators.deliveries import delivery_counts
from pricelake.operators.reports import FAILED, NO_MESSAGES, load_status
from pricelake.plans.daily_load import load_deliveries
from pricelake.plans.snapshot import refresh_snapshot
from pricelake.schemas import TICK_COLUMNS
from pricelake.session import cached, checkpoint_reliably, stored
from pricelake.sources.daily_files import parse_daily_files
from pricelake.sources.notifications import parse_s3_events, explode_queue_messages
from pricelake.sources.objects import OBJECT_LOCATION_COLUMNS, FileStore
from pricelake.sources.table import LoadId, Table
from pricelake.sources.tick_files import TickParser, parse_ticks, explode_tick_lines

_FILE_COLUMNS = [*OBJECT_LOCATION_COLUMNS, "file_id"]


def load_daily_from_notifications(
    notifications_df: DataFrame,
    store: FileStore,
    daily: Table,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Load the CSV files referenced by notifications, ordered by receipt and then record number.

    Return one row per notification with ``ingested``, ``records_appended`` and ``status``.
    """
    request_key = "notification_id"
    load_order = struct("received_at", request_key, "record_no")
    file_refs_df = (
        parse_s3_events(notifications_df)
        .groupBy(request_key, *OBJECT_LOCATION_COLUMNS)
        .agg(F.min(load_order).alias("turn"))
    )
    with cached(file_refs_df), cached(_fetch_files(file_refs_df, store)) as files_df:
        resolved_df = _resolve_file_ids(file_refs_df, files_df, request_key)
        # Only the first reference to a file can append rows; later ones just count them as ingested.
        first_refs_df = (
            _drop_failed_requests(resolved_df)
            .groupBy(_FILE_COLUMNS)
            .agg(F.min("turn").alias("first_turn"))
        )
        raw_df = parse_daily_files(files_df.join(first_refs_df, _FILE_COLUMNS))
        file_reports_df = load_deliveries(
            raw_df, daily, ["first_turn", "file_id"], date_formats
        )

    appended_count = when(col("turn") == col("first_turn"), col("records_appended"))
    file_counts_df = first_refs_df.join(file_reports_df, ["first_turn", "file_id"])
    loads_df = resolved_df.join(file_counts_df, _FILE_COLUMNS, "left").withColumn(
        "records_appended", appended_count
    )
    return _summarise_requests(
        notifications_df, loads_df, request_key, ["ingested", "records_appended"]
    )


def load_ticks_from_queue(
    envelopes_df: DataFrame,
    store: FileStore,
    history: Table,
    snapshot: Table,
    load_time: datetime,
    load_id: LoadId | None = None,
    parse: TickParser = parse_ticks,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Load the distinct files referenced by each envelope, including previously loaded files.

    Return one row per envelope with its counts and ``status``. Both tables must exist.
    """
    history.require()
    snapshot.require()
    request_key = "envelope_id"
    file_refs_df = (
        parse_s3_events(explode_queue_messages(envelopes_df))
        .select(request_key, *OBJECT_LOCATION_COLUMNS)
        .distinct()
    )
    with cached(file_refs_df), cached(_fetch_files(file_refs_df, store)) as files_df:
        resolved_df = _resolve_file_ids(file_refs_df, files_df, request_key)
        raw_df = parse(explode_tick_lines(files_df))
        extra_columns = ["extra_fields"] if "extra_fields" in raw_df.columns else []
        typed_df = stored(
            cast_ticks(raw_df, time_formats).select(
                *_FILE_COLUMNS, *TICK_COLUMNS, *extra_columns, "fault"
            )
        )
    request_ticks_df = filter_valid(typed_df).join(
        _drop_failed_requests(resolved_df), _FILE_COLUMNS
    )
    history.append(
        to_history_rows(request_ticks_df, load_time, *extra_columns), load_id
    )
    refresh_snapshot(history, snapshot, load_time)

    file_counts_df = delivery_counts(typed_df, _FILE_COLUMNS)
    loads_df = resolved_df.join(
        file_counts_df.withColumnRenamed("valid", "records_appended"),
        _FILE_COLUMNS,
        "left",
    )
    count_columns = ["ingested", "bad_price", "bad_time", "records_appended"]
    return _summarise_requests(envelopes_df, loads_df, request_key, count_columns)


def _fetch_files(file_refs_df: DataFrame, store: FileStore) -> DataFrame:
    return store(file_refs_df.select(*OBJECT_LOCATION_COLUMNS).dropna().distinct())


def _resolve_file_ids(
    file_refs_df: DataFrame, files_df: DataFrame, request_key: str
) -> DataFrame:
    """Add ``file_id`` to each reference, and flag requests with a missing file as ``failed``."""
    joined_df = file_refs_df.join(
        files_df.select(_FILE_COLUMNS), list(OBJECT_LOCATION_COLUMNS), "left"
    )
    request_status_df = joined_df.groupBy(request_key).agg(
        bool_or(isnull("file_id")).alias("failed")
    )
    return checkpoint_reliably(joined_df.join(request_status_df, request_key))


def _drop_failed_requests(resolved_df: DataFrame) -> DataFrame:
    return resolved_df.filter(~col("failed"))


def _summarise_requests(
    requests_df: DataFrame,
    loads_df: DataFrame,
    request_key: str,
    count_columns: Sequence[str],
) -> DataFrame:
    """Sum the per-file counts for each request and add its status."""
    failed = col("failed")
    totals_df = loads_df.groupBy(request_key, "failed").agg(
        *(F.sum(when(~failed, col(name))).alias(name) for name in count_columns)
    )
    status = (
        when(failed.isNull(), NO_MESSAGES).when(failed, FAILED).otherwise(load_status())
    )
    report_df = (
        requests_df.select(request_key)
        .join(totals_df, request_key, "left")
        .fillna(0, list(count_columns))
    )
    return report_df.select(request_key, *count_columns, status.alias("status"))
