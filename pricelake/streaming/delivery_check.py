"""Reconcile published records against history appends to track which records were delivered.

Each record gets a delivery status on arrival, which later loads can update. Nothing is buffered in
memory until the input ends, and the result doesn't depend on which stream is ahead.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    explode,
    expr,
    hour,
    isnotnull,
    least,
    lit,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from pricelake import schemas
from pricelake.functions.times import period_start
from pricelake.operators.cleaning import filter_valid
from pricelake.operators.keys import prune_to_candidates, join_null_safe
from pricelake.schemas import TICK_COLUMNS
from pricelake.session import cached, stored
from pricelake.sources.records import decode_records
from pricelake.sources.table import LoadId, StagedWrite, Table
from pricelake.streaming.schedule import Schedule
from pricelake.streaming.summaries import Period, truncate_to_period

DELIVERY_DEADLINE = timedelta(hours=1)

_ARRIVAL_COLUMNS = ["record_id", "value", "arrived_at"]
_RECORD_COLUMNS = ["record_id", *TICK_COLUMNS, "arrived_at"]
_LOAD_COLUMNS = [*TICK_COLUMNS, "etl_loading_ts"]
_DELIVERY_STATUS_SCHEMA = (
    "record_id bigint, symbol string, price bigint, produced_at timestamp_ntz, "
    "arrived_at timestamp_ntz, loaded_at timestamp_ntz, delivered boolean, period date"
)


class DeliveryCheck:
    """Tracks delivery statuses (``verdicts``) and loaded ticks (``loads``) under ``path``."""

    def __init__(self, spark: SparkSession, path: str, period: Period = "day"):
        self.verdicts = Table(
            spark, f"{path}/verdicts", _DELIVERY_STATUS_SCHEMA, "period"
        )
        self.loads = Table(
            spark, f"{path}/loads", f"{schemas.SNAPSHOT_SCHEMA}, period date", "period"
        )
        self.period = self.verdicts.version().notes.get("period", period)

    def start(
        self, records: DataFrame, history: DataFrame, schedule: Schedule
    ) -> StreamingQuery:
        """Update delivery statuses from a stream of records and a stream of history rows."""

        def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
            self._add(
                batch_df.select(_ARRIVAL_COLUMNS),
                batch_df.select(_LOAD_COLUMNS),
                load_id,
            )

        arrivals = records.select(_ARRIVAL_COLUMNS)
        combined = arrivals.unionByName(
            history.select(_LOAD_COLUMNS), allowMissingColumns=True
        )
        return schedule.for_each_batch(combined, process_batch)

    def follow(
        self, records: DataFrame, history: Table, schedule: Schedule
    ) -> StreamingQuery:
        """Like `start`, but stream the rows committed to a history table."""

        def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
            self._add(
                batch_df.select(_ARRIVAL_COLUMNS),
                history.read_followed(batch_df).select(_LOAD_COLUMNS),
                load_id,
            )

        combined = records.select(_ARRIVAL_COLUMNS).unionByName(
            history.follow(), allowMissingColumns=True
        )
        return schedule.for_each_batch(combined, process_batch)

    def _add(self, arrivals: DataFrame, loads: DataFrame, load_id: LoadId) -> None:
        """Match new records to loads within their deadline, and existing statuses to new loads."""
        version = self.verdicts.version()
        if version.has(load_id):
            return
        loads = self._kept(loads.filter(isnotnull("etl_loading_ts")), load_id)
        decoded = decode_records(arrivals.filter(isnotnull("arrived_at")))
        with cached(filter_valid(decoded).select(_RECORD_COLUMNS)) as records:
            candidate_loads = _read_hours(
                self.loads, self._hours(records.select(_epoch_hour("arrived_at")), 1)
            )
            new_statuses = _match_records_to_loads(
                records, _group_load_times(candidate_loads, records)
            )
            folders, updated_statuses = self._revisions(loads)
            combined = new_statuses.unionByName(
                updated_statuses.select(new_statuses.columns)
            )

            # Write pending records to separate folders so delivered records are rarely rewritten.
            with cached(self._filed(combined, "arrived_at")) as statuses:
                status_dfs = [
                    statuses.filter("delivered"),
                    statuses.filter("NOT delivered"),
                ]
                delivered, pending = (
                    self.verdicts.stage(self.verdicts.balanced(df)) for df in status_dfs
                )
                staged = StagedWrite(
                    delivered.folders + pending.folders, delivered.columns
                )
                self.verdicts.publish(
                    staged, version, folders, load_id, {"period": self.period}
                )

    def _kept(self, loads: DataFrame, load_id: LoadId) -> DataFrame:
        """Append new loads idempotently and return them with their ``hour_no``."""
        hourly_loads = self._filed(loads, "etl_loading_ts")
        version = self.loads.version()
        if version.has(load_id):
            return hourly_loads
        staged = self.loads.stage(self.loads.balanced(hourly_loads))
        self.loads.publish(staged, version, load=load_id)
        return self.loads.read(staged.folders)

    def _revisions(self, loads: DataFrame) -> tuple[list[str], DataFrame]:
        """Return the folders where new loads change a status, and their replacement rows."""
        candidate_statuses = _read_hours(
            self.verdicts, self._hours(loads.select("hour_no"), -1)
        )
        if not (
            candidate_hours := self._hours(
                candidate_statuses.select(_epoch_hour("arrived_at")), 1
            )
        ):
            return [], self.verdicts.read([])
        load_times = stored(
            _group_load_times(
                _filter_by_hours(loads, candidate_hours), candidate_statuses
            )
        )
        changed_folders = (
            _update_delivery_status(candidate_statuses, load_times)
            .filter("is_revised")
            .select("folder")
            .distinct()
        )
        folders = [folder for (folder,) in changed_folders.collect()]
        return folders, _update_delivery_status(self.verdicts.read(folders), load_times)

    def _filed(self, df: DataFrame, time_col: str) -> DataFrame:
        return df.withColumns(
            {
                "hour_no": _epoch_hour(time_col),
                "period": truncate_to_period(time_col, self.period),
            }
        )

    def _hours(self, epoch_hours: DataFrame, offset: int) -> dict[int, str]:
        """Map each epoch hour, and that hour plus ``offset``, to its period partition."""
        distinct_hours = epoch_hours.toDF("hour_no").dropna().distinct()
        hours = distinct_hours.selectExpr(
            f"explode(array(hour_no, hour_no + {offset})) AS hour_no"
        )
        hour_start = expr("TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, hour_no)")
        hour_periods = self._filed(hours.select(hour_start.alias("time")), "time")
        return dict(hour_periods.selectExpr("hour_no", "string(period)").collect())


def _read_hours(table: Table, hours: dict[int, str]) -> DataFrame:
    """Read only the partitions containing ``hours``, then filter to those hours."""
    return _filter_by_hours(
        table.read_with_folder(table.version().folders_of(hours.values())), hours
    )


def _filter_by_hours(df: DataFrame, hours: dict[int, str]) -> DataFrame:
    """Filter to rows whose ``hour_no`` is null or in ``hours``.

    Spark can use this column for Parquet data skipping, but not a ``timestamp_ntz`` column.
    """
    if not hours or "hour_no" not in df.columns:
        return df
    return df.filter(f"hour_no IS NULL OR hour_no IN ({', '.join(map(str, hours))})")


def _epoch_hour(time_col: str) -> Column:
    return unix_date(to_date(time_col)) * 24 + hour(time_col)


def _update_delivery_status(statuses: DataFrame, load_times: DataFrame) -> DataFrame:
    """Update delivery statuses from new loads, flagging changed rows with ``is_revised``."""
    matched = _match_records_to_loads(
        statuses.drop("delivered").withColumnRenamed("loaded_at", "before"), load_times
    )
    first_loaded_at = least("loaded_at", "before")
    is_revised = ~first_loaded_at.eqNullSafe(col("before"))
    return matched.withColumns(
        {
            "loaded_at": first_loaded_at,
            "delivered": first_loaded_at.isNotNull(),
            "is_revised": is_revised,
        }
    )


def _group_load_times(loads: DataFrame, records: DataFrame) -> DataFrame:
    """Group candidate load times by tick and by each arrival hour they can match.

    Each record then joins to one row holding at most two hours of load times, regardless of how
    many duplicates its tick has.
    """
    loaded_at = col("etl_loading_ts")
    return (
        prune_to_candidates(loads, records, TICK_COLUMNS, "produced_at")
        .withColumn("hour", period_start(loaded_at, 60))
        .withColumn(
            "hour", explode(array("hour", col("hour") - lit(DELIVERY_DEADLINE)))
        )
        .groupBy(*TICK_COLUMNS, "hour")
        .agg(collect_set(loaded_at).alias("load_times"))
    )


def _match_records_to_loads(records: DataFrame, load_times: DataFrame) -> DataFrame:
    """Add ``loaded_at``, the tick's first load between arrival and deadline, and ``delivered``."""
    arrived_at = col("arrived_at")
    deadline = arrived_at + lit(DELIVERY_DEADLINE)
    on_time_loads = F.filter(
        "load_times", lambda load_time: load_time.between(arrived_at, deadline)
    )
    hourly_records = records.withColumn("hour", period_start(arrived_at, 60))
    return (
        join_null_safe(hourly_records, load_times, [*TICK_COLUMNS, "hour"], "left")
        .select(*records.columns, array_min(on_time_loads).alias("loaded_at"))
        .withColumn("delivered", isnotnull("loaded_at"))
    )
