"""Queries that serve and maintain the stored tables."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    struct,
    to_date,
    zeroifnull,
)

from pricelake import lake
from pricelake.functions.times import time_literal
from pricelake.functions.values import widen_to_decimal
from pricelake.operators.closes import broadcast_join_by_date
from pricelake.operators.copies import count_duplicates
from pricelake.plans import maintenance
from pricelake.plans.retirement import retire_dead_folders
from pricelake.plans.snapshot import rebuild_snapshot, refresh_snapshot
from pricelake.queries import shared_sql as sql
from pricelake.queries.dataset import Dataset
from pricelake.queries.sandbox import RUN_TIME, Sandbox
from pricelake.session import checkpoint_reliably

LATEST_PRICES_SQL = f"""
WITH {sql.CORRECTLY_PARTITIONED}
SELECT symbol, price, produced_at, {sql.RUN_TIME_SQL} AS etl_loading_ts
FROM well_filed QUALIFY {sql.IS_LATEST}
"""


def latest_price_snapshot(
    spark: SparkSession, data_dir: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild the snapshot of each symbol's latest price from the full history and return it."""
    snapshot = Sandbox(spark).lake.snapshot
    rebuild_snapshot(Dataset(spark, data_dir).history, snapshot, load_time)
    return snapshot.read()


_TABLE_SIZES = """
SELECT table_name, data_year, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count
FROM (
    SELECT 'price_by_date' AS table_name, p_year AS data_year, company AS symbol FROM price_by_date
    UNION ALL SELECT 'stream_prices_history', p_year, symbol FROM stream_prices_history
    UNION ALL SELECT 'latest_prices', CAST(year(produced_at) AS INT), symbol FROM latest_prices
)
GROUP BY table_name, data_year
"""

TABLE_SIZES_SQL = f"WITH latest_prices AS ({LATEST_PRICES_SQL}) {_TABLE_SIZES}"


def register_price_tables(
    spark: SparkSession, data_dir: str, statement: str = _TABLE_SIZES
) -> DataFrame:
    """Write and register the three price tables, then run ``statement`` (row counts by default)."""
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(spark, views=True)
    sandbox.with_daily(dataset.daily)
    refresh_snapshot(
        sandbox.with_history(dataset.history), sandbox.lake.snapshot, RUN_TIME
    )
    sandbox.lake.register()
    return sandbox.lake.sql(statement)


DISTINCT_HISTORY_SQL = """
SELECT symbol, price, produced_at, min(etl_loading_ts) AS etl_loading_ts,
    year(produced_at)::INT AS p_year, count(*) AS copies
FROM stream_prices_history GROUP BY symbol, price, produced_at
"""


def dedupe_tick_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history to one row per distinct tick and return it."""
    history = Sandbox(spark).with_history(Dataset(spark, data_dir).history)
    maintenance.dedupe_history(history)
    return history.read()


YEAR_PARTITION_CHANGES_SQL = """
SELECT p_year, count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (moved AND NOT is_after) AS moved_out,
    count(*) FILTER (moved AND is_after) AS moved_in, count(*) FILTER (is_after) AS rows_after,
    coalesce(sum(price) FILTER (is_after), 0)::DECIMAL(38, 0) AS price_sum_after
FROM (
    SELECT unnest([p_year, year(produced_at)::INT]) AS p_year, unnest([false, true]) AS is_after,
        h.p_year != year(produced_at) AS moved, price
    FROM stream_prices_history h
) GROUP BY p_year
"""


def repair_year_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move history rows to the correct year partition and return yearly counts before and after."""
    history = Sandbox(spark).with_history(Dataset(spark, data_dir).history)
    move_counts = maintenance.repair_year_partitions(history)
    aggregates = {
        "rows_after": count("*"),
        "price_sum_after": F.sum(widen_to_decimal("price")),
    }
    totals_after = (
        history.read()
        .groupBy("p_year")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    report = move_counts.join(totals_after, "p_year", "left")
    return report.withColumns({name: zeroifnull(name) for name in aggregates})


YEARLY_SYMBOL_TOTALS_SQL = """
SELECT p_year, symbol, count(*) AS row_count, sum(price)::DECIMAL(38, 0) AS price_sum,
    min(produced_at) AS first_at, max(produced_at) AS last_at,
    max(etl_loading_ts) AS last_loaded_at
FROM stream_prices_history GROUP BY ALL
"""


def compact_tick_history(
    spark: SparkSession,
    data_dir: str,
    target_bytes: int = maintenance.TARGET_FILE_BYTES,
) -> DataFrame:
    """Simulate the file layout of daily loads, compact it, and return totals per year and symbol."""
    history = Sandbox(spark).with_history(
        _repartition_by_load_date(Dataset(spark, data_dir).history)
    )
    maintenance.compact(history, target_bytes)
    return (
        history.read()
        .groupBy("p_year", "symbol")
        .agg(
            count("*").alias("row_count"),
            F.sum(widen_to_decimal("price")).alias("price_sum"),
            F.min("produced_at").alias("first_at"),
            F.max("produced_at").alias("last_at"),
            F.max("etl_loading_ts").alias("last_loaded_at"),
        )
    )


def _repartition_by_load_date(
    history: DataFrame, rows_per_task: int = 1_000_000
) -> DataFrame:
    """Repartition so each load date gets its own files, splitting high-volume dates across tasks."""
    load_day = to_date("etl_loading_ts").alias("load_day")
    tasks_per_day = history.groupBy(load_day).agg(
        ceil(count("*") / rows_per_task).alias("tasks")
    )
    tasks_per_day = checkpoint_reliably(
        tasks_per_day.withColumn(
            "last_task", F.sum("tasks").over(Window.orderBy("load_day"))
        )
    )
    (num_partitions,) = tasks_per_day.agg(F.sum("tasks")).first()
    indexed_rows = history.select(
        "*", load_day, col("_metadata.row_index").alias("row_no")
    )
    partition_id = (col("last_task") - pmod("row_no", "tasks")).cast("int")
    repartitioned = broadcast_join_by_date(
        indexed_rows, tasks_per_day, "load_day"
    ).repartitionById(num_partitions or 1, partition_id)
    return repartitioned.select(history.columns)


RETAINED_AND_ARCHIVED_SQL = f"""
WITH {sql.CORRECTLY_PARTITIONED}, latest AS (FROM well_filed QUALIFY {sql.IS_LATEST}),
marked AS (
    SELECT *, produced_at >= TIMESTAMP '2024-07-01' OR p_year = year(produced_at) AND EXISTS (
        FROM latest l WHERE l.symbol IS NOT DISTINCT FROM h.symbol
            AND l.price = h.price AND l.produced_at = h.produced_at) AS kept
    FROM stream_prices_history h
)
SELECT symbol, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS archived_rows,
    min(produced_at) FILTER (kept) AS oldest_kept_at
FROM marked GROUP BY symbol
"""


def archive_old_ticks(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Archive ticks older than ``cutoff`` and return retained and archived counts per symbol."""
    sandbox = Sandbox(spark)
    history = sandbox.with_history(Dataset(spark, data_dir).history)
    archive = lake.history_table(spark, sandbox.path("archive"))
    maintenance.archive_old_ticks(history, archive, cutoff)
    retained = history.read().select("symbol", col("produced_at").alias("kept_at"))
    all_ticks = retained.unionByName(
        archive.read().select("symbol"), allowMissingColumns=True
    )
    return all_ticks.groupBy("symbol").agg(
        count("kept_at").alias("kept_rows"),
        count_if(isnull("kept_at")).alias("archived_rows"),
        F.min("kept_at").alias("oldest_kept_at"),
    )


PARTITION_TOTALS_SQL = f"""
SELECT table_name, data_year, symbol, count(*) AS row_count,
    sum(price)::DECIMAL(38, 0) AS price_sum, max(produced_at) AS last_at
FROM (
    SELECT 'stream_prices_history' AS table_name, p_year AS data_year, symbol, price, produced_at
    FROM stream_prices_history
    UNION ALL SELECT 'latest_prices', year(produced_at)::INT, symbol, price, produced_at
    FROM ({LATEST_PRICES_SQL})
) GROUP BY ALL
"""


def retire_dead_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and compact a history, clean up stale files, and return totals read directly from Parquet."""
    rows = Dataset(spark, data_dir).history
    sandbox = Sandbox(spark)
    history = sandbox.lake.history
    snapshot = sandbox.lake.snapshot
    is_first_batch = col("etl_loading_ts") < time_literal(datetime(2024, 7, 1))
    for batch in (rows.filter(is_first_batch), rows.filter(~is_first_batch)):
        history.append(batch)
        refresh_snapshot(history, snapshot, RUN_TIME)
    maintenance.compact(history)
    history.stage(rows)

    def clean_up_and_aggregate(table_name: str, year: Column) -> DataFrame:
        table = sandbox.lake.tables[table_name]
        retire_dead_folders(table, abandoned_after=timedelta(0))
        visible_rows = (
            spark.read.parquet(table.root.uri)
            if table.version().folders
            else table.read()
        )
        return visible_rows.groupBy(
            lit(table_name).alias("table_name"), year.alias("data_year"), "symbol"
        ).agg(
            count("*").alias("row_count"),
            F.sum(widen_to_decimal("price")).alias("price_sum"),
            F.max("produced_at").alias("last_at"),
        )

    history_totals = clean_up_and_aggregate(lake.HISTORY_TABLE_NAME, col("p_year"))
    return history_totals.union(
        clean_up_and_aggregate(lake.SNAPSHOT_TABLE_NAME, F.year("produced_at"))
    )


SNAPSHOT_AFTER_ROLLBACK_SQL = """
WITH marked AS (
    SELECT symbol,
        if(p_year = year(produced_at), {'at': produced_at, 'price': price}, NULL) AS tick,
        etl_loading_ts >= TIMESTAMP '2024-12-09' AND etl_loading_ts < TIMESTAMP '2024-12-27' AS gone
    FROM stream_prices_history
), symbols AS (
    SELECT symbol, count(*) FILTER (gone) AS removed_rows, count(*) FILTER (NOT gone) AS kept_rows,
        max(tick) AS earlier, max(tick) FILTER (NOT gone) AS later
    FROM marked GROUP BY symbol
)
SELECT symbol, removed_rows, kept_rows, later.price AS price, later['at'] AS produced_at,
    earlier IS DISTINCT FROM later AS changed
FROM symbols
"""


def roll_back_tick_loads(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 12, 9),
    end: datetime = datetime(2024, 12, 27),
) -> DataFrame:
    """Roll back loads in ``[start, end)`` and return each symbol's row counts and resulting price."""
    sandbox = Sandbox(spark)
    history = sandbox.with_history(Dataset(spark, data_dir).history)
    snapshot = sandbox.lake.snapshot
    refresh_snapshot(history, snapshot, RUN_TIME)
    tick = struct("price", "produced_at")
    combined = snapshot.read().select("symbol", tick.alias("earlier"))
    for df in (
        maintenance.roll_back_loads(history, snapshot, start, end, RUN_TIME),
        count_duplicates(history.read(), ["symbol"], "kept_rows"),
        snapshot.read().select("symbol", tick.alias("later")),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    tick_after_rollback = F.max("later")
    return combined.groupBy("symbol").agg(
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("removed_rows", "kept_rows")
        ),
        *(tick_after_rollback[name].alias(name) for name in ("price", "produced_at")),
        (~tick_after_rollback.eqNullSafe(F.max("earlier"))).alias("changed"),
    )
