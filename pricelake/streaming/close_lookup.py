"""Look up previous closes across micro-batches without rescanning the daily table."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lead, lit

from pricelake.functions.times import date_literal
from pricelake.operators.closes import company_date_window, get_valid_closes
from pricelake.session import stored

_MAX_DATE_RANGES = 16
_TYPICAL_GAP_DAYS = 7


class CloseLookup:
    """A materialized lookup of valid closes, rebuilt only when the daily table changes.

    Each row records the last date on which it is the previous close. Rows are sorted by date, and
    those with long validity ranges, such as each company's latest close, are clustered separately.
    Parquet statistics can then skip nearly all closes that don't apply to the requested dates.
    """

    def __init__(self, read_daily: Callable[[], DataFrame]):
        self._read_daily = read_daily
        self._copies: dict[int, DataFrame] = {}

    def in_force_on(self, days: Sequence[date]) -> DataFrame:
        """Return valid closes, including every company's latest close before each of ``days``."""
        range_predicates = (
            (col("close_date") < date_literal(end_date))
            & (col("until") >= date_literal(start_date))
            for start_date, end_date in _build_date_ranges(sorted(days))
        )
        return (
            self._current_copy()
            .filter(reduce(or_, range_predicates, lit(False)))
            .drop("until")
        )

    def _current_copy(self) -> DataFrame:
        daily_df = self._read_daily()
        cache_key = hash(frozenset(daily_df.inputFiles()) or daily_df.semanticHash())
        if cache_key not in self._copies:
            valid_until = coalesce(
                lead("close_date").over(company_date_window()), date_literal(date.max)
            )
            sort_keys = [datediff("until", "close_date") > _TYPICAL_GAP_DAYS, "until"]
            closes = get_valid_closes(daily_df).withColumn("until", valid_until)
            sorted_closes = closes.repartitionByRange(
                *sort_keys, "company"
            ).sortWithinPartitions(*sort_keys)
            self._copies = {cache_key: stored(sorted_closes)}
        return self._copies[cache_key]


def _build_date_ranges(days: list[date]) -> list[tuple[date, date]]:
    """Group sorted dates into at most `_MAX_DATE_RANGES` ranges, splitting at the largest gaps."""
    gap_indices = sorted(range(1, len(days)), key=lambda i: days[i - 1] - days[i])
    split_indices = sorted(gap_indices[: _MAX_DATE_RANGES - 1])
    return [
        (days[start], days[end - 1])
        for start, end in zip([0, *split_indices], [*split_indices, len(days)])
        if start < end
    ]
