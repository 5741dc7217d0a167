"""Reconcile a load's ingested and written row counts."""

import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, when

from pricelake.errors import BadValueError
from pricelake.operators.cleaning import BAD_PRICE, BAD_TIME

SUCCESS = "success"
WARNING = "success with warning"
FAILED = "failed"
LOADED = "loaded"
NO_MESSAGES = "no_messages"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Status and metrics of one load. ``ingested`` is the sum of the other four row counts."""

    status: str
    ingested: int
    bad_price: int
    bad_time: int
    already_present: int
    records_appended: int
    duration_seconds: int


def quality_counts() -> list[Column]:
    """Return the aggregates ``ingested``, ``bad_price`` and ``bad_time`` over typed rows."""
    rejected_counts = [
        count_if(col("fault") == reason).alias(reason)
        for reason in (BAD_PRICE, BAD_TIME)
    ]
    return [count("*").alias("ingested"), *rejected_counts]


def load_status() -> Column:
    """Return ``SUCCESS`` if a delivery is non-empty and fully appended, else ``WARNING``."""
    is_complete = (col("ingested") > 0) & (col("records_appended") == col("ingested"))
    return when(is_complete, SUCCESS).otherwise(WARNING)


def count_valid(counts: Mapping[str, int]) -> int:
    """Return the number of valid rows, given the results of `quality_counts`."""
    return counts["ingested"] - counts[BAD_PRICE] - counts[BAD_TIME]


def raise_on_invalid_rows(counts: Mapping[str, int]) -> None:
    """Fail a strict load with `BadValueError` if any row is invalid."""
    if count_valid(counts) < counts["ingested"]:
        raise BadValueError(
            f"{counts[BAD_PRICE]} bad prices and {counts[BAD_TIME]} bad times"
        )


def finish_load(
    counts: Mapping[str, int], appended_count: int, start_time: float
) -> LoadReport:
    """Build and log the load report. ``start_time`` must come from ``time.monotonic``."""
    report = LoadReport(
        status=SUCCESS if 0 < appended_count == counts["ingested"] else WARNING,
        **counts,
        already_present=count_valid(counts) - appended_count,
        records_appended=appended_count,
        duration_seconds=round(time.monotonic() - start_time),
    )
    _log.log(
        logging.INFO if report.status == SUCCESS else logging.WARNING, "%s", report
    )
    return report
