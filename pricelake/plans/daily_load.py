"""Incremental daily load: clean incoming closes and append only rows with new keys.

The load is insert-only and idempotent: a changed price for an existing key is ignored, and
reloading the same data appends nothing. Use `pricelake.plans.corrections` to update prices.
"""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricelake.operators.cleaning import (
    to_daily_rows,
    type_closes,
    type_closes_strictly,
    filter_valid,
)
from pricelake.operators.deliveries import (
    filter_accepted_batches,
    daily_report,
    validate_batches,
    with_appended_counts,
)
from pricelake.operators.keys import (
    prune_to_candidates,
    keep_first_delivery_per_new_key,
    filter_new_records,
)
from pricelake.operators.reports import (
    LoadReport,
    finish_load,
    quality_counts,
    raise_on_invalid_rows,
)
from pricelake.schemas import DAILY_KEY
from pricelake.session import cached, checkpoint_reliably
from pricelake.sources.daily_files import read_daily_files
from pricelake.sources.table import Table

# Sort orders for deliveries. When two deliveries contain the same key, the first takes precedence.
BY_FILE_TIME = ("modified_at", "file_path")
BY_FILE_NAME = ("file_path",)
BY_RECEIPT = ("received_at", "batch_id")


def load_daily_files(
    paths: Sequence[str],
    daily: Table,
    order_by: Sequence[str] = BY_FILE_TIME,
    strict: bool = False,
    date_formats: Sequence[str] = (),
) -> LoadReport:
    """Load CSV files or directories into ``daily``, creating the table if it does not exist."""
    raw_df = read_daily_files(daily.spark, paths)
    return load_daily(raw_df, daily, order_by, strict=strict, date_formats=date_formats)


def load_daily(
    raw_df: DataFrame,
    daily: Table,
    order_by: Sequence[str] = (),
    nulls_match: bool = True,
    strict: bool = False,
    date_formats: Sequence[str] = (),
) -> LoadReport:
    """Load raw closes into ``daily`` and return the load report.

    The ``order_by`` columns identify and order deliveries; if empty, the input is one delivery.
    With ``nulls_match=False``, keys follow SQL null semantics: a row with a null company is always
    new. A ``strict`` load stores missing prices as null, but fails entirely on an unparseable
    value. Dates are parsed as ISO, falling back to ``date_formats``.
    """
    start_time = time.monotonic()
    with cached(_parse_closes(raw_df, order_by, strict, date_formats)) as typed_df:
        counts = typed_df.agg(*quality_counts()).first().asDict()
        if strict:
            raise_on_invalid_rows(counts)
        version = daily.version()
        stored_df = daily.read(version.folders)
        with cached(
            to_daily_rows(
                get_new_closes(filter_valid(typed_df), stored_df, order_by, nulls_match)
            )
        ) as new_df:
            appended_count = new_df.count()
            if appended_count:
                daily.append(new_df, checked_against=version)
    return finish_load(counts, appended_count, start_time)


def load_deliveries(
    raw_df: DataFrame,
    daily: Table,
    order_by: Sequence[str],
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Like `load_daily`, but return one report row per non-empty delivery."""
    version = daily.version()
    with cached(_parse_closes(raw_df, order_by, date_formats=date_formats)) as typed_df:
        with cached(
            get_new_closes(
                filter_valid(typed_df), daily.read(version.folders), order_by
            )
        ) as new_df:
            daily.append(to_daily_rows(new_df), checked_against=version)
            return checkpoint_reliably(daily_report(typed_df, new_df, order_by))


def preview_batches(raw_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Dry-run the load in order of receipt and return one report row per ``batch_id``."""
    with cached(_parse_closes(raw_df, BY_RECEIPT)) as typed_df:
        new_df = get_new_closes(filter_valid(typed_df), stored_df, BY_RECEIPT)
        return checkpoint_reliably(daily_report(typed_df, new_df, ["batch_id"]))


def load_daily_strict(raw_df: DataFrame, daily: Table) -> DataFrame:
    """Load only the batches with no unparseable values, and return one report row per batch."""
    with cached(type_closes_strictly(raw_df).drop("price_date")) as typed_df:
        batch_status_df = checkpoint_reliably(validate_batches(typed_df))
        version = daily.version()
        stored_df = daily.read(version.folders)
        with cached(
            get_new_closes(
                filter_accepted_batches(typed_df, batch_status_df),
                stored_df,
                BY_RECEIPT,
            )
        ) as new_df:
            daily.append(to_daily_rows(new_df), checked_against=version)
            report_df = checkpoint_reliably(
                with_appended_counts(batch_status_df, new_df, ["batch_id"])
            )
    return report_df.select(
        "batch_id", "ingested", "first_bad_line", "records_appended", "status"
    )


def get_new_closes(
    closes_df: DataFrame,
    stored_df: DataFrame,
    order_by: Sequence[str] = (),
    nulls_match: bool = True,
) -> DataFrame:
    """Return the typed closes to append. Duplicates within a delivery are preserved."""
    candidates_df = prune_to_candidates(stored_df, closes_df, DAILY_KEY, "close_date")
    if not order_by:
        return filter_new_records(closes_df, candidates_df, DAILY_KEY, nulls_match)
    if nulls_match:
        return keep_first_delivery_per_new_key(
            closes_df, candidates_df, DAILY_KEY, order_by
        )
    non_null_df = keep_first_delivery_per_new_key(
        closes_df.filter("company IS NOT NULL"), candidates_df, DAILY_KEY, order_by
    )
    return non_null_df.unionByName(closes_df.filter("company IS NULL"))


def _parse_closes(
    raw_df: DataFrame,
    order_by: Sequence[str],
    strict: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    typed_df = (type_closes_strictly if strict else type_closes)(raw_df, date_formats)
    return typed_df.select(*order_by, *DAILY_KEY, "close_price", "fault")
