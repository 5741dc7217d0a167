"""Maintain a snapshot of all ticks in the latest valid batch, without ranking them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, struct, when
from pyspark.sql.streaming import StreamingQuery

from pricelake import schemas
from pricelake.errors import SplitBatchError
from pricelake.functions.times import utc_now
from pricelake.operators.cleaning import to_history_rows, cast_ticks
from pricelake.operators.deliveries import validate_batches
from pricelake.operators.reports import LOADED
from pricelake.schemas import TICK_COLUMNS
from pricelake.session import cached
from pricelake.sources.table import LoadId, Table
from pricelake.streaming.schedule import Schedule

# Table metadata key for the current batch's received timestamp and ID.
_CURRENT_BATCH_KEY = "batch"


def get_last_batch_table(spark: SparkSession, path: str) -> Table:
    """Return the unpartitioned snapshot of the last accepted batch at ``path``."""
    return Table(spark, path, schemas.HISTORY_SCHEMA)


def stream_last_batch(
    raw_df: DataFrame, snapshot: Table, schedule: Schedule
) -> StreamingQuery:
    """Overwrite ``snapshot`` with the most recently received batch that has no invalid rows.

    A batch that arrives after a newer one is skipped. Valid rows of the current batch that arrive
    in a later micro-batch are added to it. Any other split across micro-batches that affects the
    snapshot raises `SplitBatchError`, because the required rows are no longer available.
    """
    seen_batches = Table(
        snapshot.spark, f"{schedule.checkpoint}/seen_batches", "batch_id bigint"
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if seen_batches.version().has(load_id):
            return
        with cached(batch_df) as typed_ticks, cached(
            validate_batches(typed_ticks)
        ) as batch_statuses:
            if not snapshot.version().has(load_id):
                _overwrite_with_latest_batch(
                    typed_ticks, batch_statuses, snapshot, seen_batches, load_id
                )
            seen_batches.append(batch_statuses.select("batch_id"), load_id)

    return schedule.for_each_batch(cast_ticks(raw_df), process_batch)


def _overwrite_with_latest_batch(
    typed_ticks: DataFrame,
    batch_statuses: DataFrame,
    snapshot: Table,
    seen_batches: Table,
    load_id: LoadId,
) -> None:
    current_batch = snapshot.version().notes.get(_CURRENT_BATCH_KEY, [])
    is_accepted = col("status") == LOADED
    is_current = col("batch_id").isin(current_batch[1:])
    latest_batch, is_continuation_valid = batch_statuses.agg(
        F.max(when(is_accepted, struct("received_at", "batch_id"))),
        bool_and(when(is_current, is_accepted)),
    ).first()
    selected_batch = max(
        current_batch,
        (
            [latest_batch.received_at.isoformat(), latest_batch.batch_id]
            if latest_batch
            else []
        ),
    )
    is_selected = col("batch_id").isin(selected_batch[1:])
    ticks = typed_ticks.filter(is_selected).select(*TICK_COLUMNS)

    if selected_batch[1:] != current_batch[1:]:
        if not seen_batches.read().filter(is_selected).isEmpty():
            raise SplitBatchError(
                f"an earlier part of batch {selected_batch[1]} was refused or passed over"
            )
    elif is_continuation_valid is None:
        return
    elif is_continuation_valid:
        ticks = ticks.union(snapshot.read().select(*TICK_COLUMNS))
    else:
        raise SplitBatchError(
            f"batch {selected_batch[1]} is shown, but a later part of it has a bad row"
        )
    snapshot.replace(
        to_history_rows(ticks, utc_now()),
        load=load_id,
        notes={_CURRENT_BATCH_KEY: selected_batch},
    )
