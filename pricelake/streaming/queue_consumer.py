"""Consume the file notification queue as a stream, loading each file exactly once.

Unlike the batch handler, which fails a whole envelope, the consumer assigns an outcome per message:

- ``skipped``: it is a test event or references no file;
- ``dead``: it is unreadable or references a missing file, and goes to the dead-letter table;
- ``repeat``: all its files were loaded by earlier messages;
- ``loaded``: it loaded those of its files that no earlier message had loaded.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from pricelake.functions.times import utc_now
from pricelake.operators.cleaning import to_history_rows, clean_ticks
from pricelake.operators.keys import prefilter_by_key_hash
from pricelake.plans.snapshot import refresh_snapshot
from pricelake.schemas import TICK_COLUMNS
from pricelake.session import cached, checkpoint_reliably
from pricelake.sources.notifications import parse_s3_events, explode_queue_messages
from pricelake.sources.objects import OBJECT_LOCATION_COLUMNS, FileStore
from pricelake.sources.table import LoadId, Table
from pricelake.sources.tick_files import parse_ticks_with_extras, explode_tick_lines
from pricelake.streaming.schedule import Schedule

_MESSAGE_KEY = ["envelope_id", "message_no"]
_MESSAGE_KEY_SCHEMA = "envelope_id bigint, message_no int"


class QueueConsumer:
    """Consumer with ``outcomes``, ``dead_letters`` and ``loaded_files`` tables under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        outcome_schema = "outcome string, records_appended bigint, extra_values bigint"
        dead_letter_schema = "received_at timestamp_ntz, body string, reason string"
        self.outcomes = Table(
            spark, f"{path}/outcomes", f"{_MESSAGE_KEY_SCHEMA}, {outcome_schema}"
        )
        self.dead_letters = Table(
            spark,
            f"{path}/dead_letters",
            f"{_MESSAGE_KEY_SCHEMA}, {dead_letter_schema}",
        )
        self.loaded_files = Table(
            spark, f"{path}/files", "bucket_name string, object_key string"
        )

    def start(
        self,
        envelopes: DataFrame,
        file_store: FileStore,
        history: Table,
        snapshot: Table,
        schedule: Schedule,
    ) -> StreamingQuery:
        """Append ticks from the referenced files, including extra fields, and refresh the snapshot.

        Each micro-batch commits to ``loaded_files`` last, so a replay produces the same outcomes
        as the first attempt and each table is written exactly once.
        """

        def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
            if self.loaded_files.version().has(load_id):
                return
            with cached(explode_queue_messages(batch_df)) as messages:
                self._consume(messages, file_store, history, snapshot, load_id)

        return schedule.for_each_batch(envelopes, process_batch)

    def _consume(
        self,
        messages: DataFrame,
        file_store: FileStore,
        history: Table,
        snapshot: Table,
        load_id: LoadId,
    ) -> None:
        file_refs = self._named_files(messages)
        new_locations = (
            file_refs.filter(~col("was_loaded"))
            .select(*OBJECT_LOCATION_COLUMNS)
            .dropna()
            .distinct()
        )
        with cached(file_store(new_locations)) as files:
            validation_results = checkpoint_reliably(
                _validate_messages(file_refs, files)
            )
            first_messages = checkpoint_reliably(
                _get_first_message_per_object(file_refs, validation_results)
            )
            raw_df = parse_ticks_with_extras(
                explode_tick_lines(
                    files.join(first_messages, list(OBJECT_LOCATION_COLUMNS))
                )
            )
            ticks = checkpoint_reliably(
                clean_ticks(raw_df).select(*_MESSAGE_KEY, *TICK_COLUMNS, "extra_fields")
            )

        now = utc_now()
        history.append(to_history_rows(ticks, now, "extra_fields"), load_id)
        refresh_snapshot(history, snapshot, now)
        self.dead_letters.append(
            messages.join(validation_results.dropna(), _MESSAGE_KEY), load_id
        )
        self.outcomes.append(
            _aggregate_outcomes(messages, validation_results, first_messages, ticks),
            load_id,
        )
        self.loaded_files.append(
            first_messages.select(*OBJECT_LOCATION_COLUMNS), load_id
        )

    def _named_files(self, messages: DataFrame) -> DataFrame:
        """Return each message's distinct object locations, flagging those already loaded."""
        events = parse_s3_events(messages).select(
            "received_at", *_MESSAGE_KEY, *OBJECT_LOCATION_COLUMNS
        )
        with cached(events.distinct()) as file_refs:
            loaded_locations = prefilter_by_key_hash(
                self.loaded_files.read(),
                file_refs,
                OBJECT_LOCATION_COLUMNS,
                file_refs.count(),
            )
            flagged_refs = file_refs.join(
                loaded_locations.withColumn("was_loaded", lit(True)),
                list(OBJECT_LOCATION_COLUMNS),
                "left",
            )
            return checkpoint_reliably(flagged_refs.fillna(False))


def _validate_messages(file_refs: DataFrame, files: DataFrame) -> DataFrame:
    """Return each non-skipped message with its dead-letter ``reason``, which is null if valid."""
    existing_files = files.select(*OBJECT_LOCATION_COLUMNS, lit(True).alias("is_found"))
    is_unreadable = isnull("bucket_name") | isnull("object_key")
    is_missing = ~col("was_loaded") & isnull("is_found")
    reason = when(bool_or(is_unreadable), "unreadable").when(
        bool_or(is_missing), "missing_file"
    )
    return (
        file_refs.join(existing_files, list(OBJECT_LOCATION_COLUMNS), "left")
        .groupBy(_MESSAGE_KEY)
        .agg(reason.alias("reason"))
    )


def _get_first_message_per_object(
    file_refs: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return each new object location with the earliest valid message that references it."""
    valid_refs = file_refs.filter(~col("was_loaded")).join(
        validation_results.dropna(), _MESSAGE_KEY, "left_anti"
    )
    first_messages = valid_refs.groupBy(*OBJECT_LOCATION_COLUMNS).agg(
        F.min(struct("received_at", *_MESSAGE_KEY)).alias("first")
    )
    return first_messages.select(
        *OBJECT_LOCATION_COLUMNS, "first.envelope_id", "first.message_no"
    )


def _aggregate_outcomes(
    messages: DataFrame,
    validation_results: DataFrame,
    first_messages: DataFrame,
    ticks: DataFrame,
) -> DataFrame:
    def select_with_message_key(df: DataFrame, **columns: Column) -> DataFrame:
        return df.select(
            *_MESSAGE_KEY, *(column.alias(name) for name, column in columns.items())
        )

    combined = select_with_message_key(messages)
    for metrics_df in (
        select_with_message_key(validation_results, is_dead=isnotnull("reason")),
        select_with_message_key(first_messages, loads=lit(True)),
        select_with_message_key(ticks, extras=size("extra_fields")),
    ):
        combined = combined.unionByName(metrics_df, allowMissingColumns=True)
    is_dead = bool_or("is_dead")
    outcome = (
        when(is_dead.isNull(), "skipped")
        .when(is_dead, "dead")
        .when(bool_or("loads"), "loaded")
        .otherwise("repeat")
    )
    return combined.groupBy(_MESSAGE_KEY).agg(
        outcome.alias("outcome"),
        count("extras").alias("records_appended"),
        zeroifnull(F.sum("extras")).alias("extra_values"),
    )
