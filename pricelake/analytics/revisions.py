"""Build the revision history (SCD Type 2) of delivered closing prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull

from pricelake.operators.running import (
    agg_preceding,
    agg_following,
    with_balanced_slices,
    with_running_aggregates,
)
from pricelake.schemas import DAILY_KEY

_REVISION_ORDER = ("received_at", "batch_id", "line_no")


def price_revisions(delivered_closes: DataFrame) -> DataFrame:
    """Return a numbered version for each delivered price that differs from the previous one.

    Each version is valid from its ``received_at`` until that of the next version.
    """
    sliced = with_balanced_slices(
        delivered_closes.select(*DAILY_KEY, *_REVISION_ORDER, "close_price"),
        DAILY_KEY,
        _REVISION_ORDER,
    )
    window_kwargs = {
        "keys": DAILY_KEY,
        "order": _REVISION_ORDER,
        "slices": col("slice_no"),
    }
    previous_row = agg_preceding(F.max, struct(*_REVISION_ORDER, "close_price"))
    with_previous = with_running_aggregates(
        sliced, **window_kwargs, previous=previous_row
    )
    versions = with_running_aggregates(
        with_previous.filter("close_price IS DISTINCT FROM previous.close_price"),
        **window_kwargs,
        older=agg_preceding(F.sum, lit(1)),
        valid_to=agg_following(F.min, col("received_at")),
    )
    return versions.select(
        *DAILY_KEY,
        (zeroifnull("older") + 1).cast("int").alias("version_no"),
        "close_price",
        col("received_at").alias("valid_from"),
        "valid_to",
    )
