"""Test that jobs read only the data they need at any table size or age, using synthetic rows."""

import json
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col, spark_partition_id

from pricelake import schemas
from pricelake.analytics.audits import count_late_ticks_by_day
from pricelake.analytics.correlation import block_pairs
from pricelake.lake import PriceLake, history_table
from pricelake.operators.latest import latest_prices
from pricelake.plans.maintenance import archive_old_ticks, compact
from pricelake.plans.snapshot import refresh_snapshot
from pricelake.plans.tick_load import load_tick_files
from pricelake.streaming import alerts
from pricelake.streaming.delivery_check import DeliveryCheck
from pricelake.streaming.loads import stream_distinct_ticks
from tests.scans import rows_read
from tests.support import (
    Inbox,
    at,
    to_multiset,
    make_raw_batch,
    make_history_df,
    write_file,
)

NOW, ROWS = at("2025-04-01"), 400_000
RECORDS_SCHEMA = "record_id bigint, key string, value binary, arrived_at timestamp_ntz"


@pytest.fixture
def ticks(spark):
    """Return unordered ticks, one per minute from the start of 2024."""
    timestamp_expr = "TIMESTAMP_NTZ '2024-01-01' + price * INTERVAL 1 MINUTE"
    return spark.range(ROWS, numPartitions=2).selectExpr(
        "'S' || id % 50 AS symbol",
        f"id * 7919 % {ROWS} AS price",
        f"{timestamp_expr} AS produced_at",
        "produced_at AS etl_loading_ts",
        "2024 AS p_year",
    )


def make_tick_json(price, produced_at):
    return json.dumps({"symbol": "S0", "price": price, "produced_at": produced_at})


def load_one_tick(lake, input_dir, price):
    path = write_file(input_dir / f"{price}.json", make_tick_json(price, "2025-01-01"))
    load_tick_files([path], lake.history, lake.snapshot, NOW)


def test_reports_and_archiving_scan_history_at_most_twice(spark, lake, ticks, tmp_path):
    history = lake.history.import_rows(ticks)
    archive = history_table(spark, str(tmp_path / "old"))
    for max_scans, job in (
        (1, lambda: latest_prices(history.read()).collect()),
        (2, lambda: count_late_ticks_by_day(history.read()).collect()),
        (2, lambda: archive_old_ticks(history, archive, at("2024-03-01"))),
    ):
        with rows_read(spark, tmp_path, history.root.uri) as scanned_rows:
            job()
        assert ROWS <= scanned_rows.count <= max_scans * ROWS


def test_load_directory_listing_does_not_grow_with_table_age(spark, tmp_path):
    def count_listed_dirs(lake):
        with mock.patch.object(
            DataFrameReader,
            "parquet",
            autospec=True,
            side_effect=DataFrameReader.parquet,
        ) as parquet_spy:
            load_one_tick(lake, tmp_path, 1)
        return sum(len(call.args) - 1 for call in parquet_spy.call_args_list)

    lakes = {
        years: PriceLake.at(spark, str(tmp_path / str(years)), f"age_{years}.")
        for years in (1, 60)
    }
    for years, lake in lakes.items():
        lake.history.append(
            make_history_df(
                spark, *(("A", 1, f"{1900 + n}-01-01") for n in range(years))
            )
        )
        refresh_snapshot(lake.history, lake.snapshot, NOW)
    assert count_listed_dirs(lakes[60]) == count_listed_dirs(lakes[1])
    assert spark.table(lakes[60].history.view).count() == 61
    assert (
        "write="
        not in spark.sql(f"SHOW CREATE TABLE {lakes[60].history.view}").first()[0]
    )


def test_duplicate_lookup_scans_only_same_day_ticks(
    spark, lake, ticks, tmp_path, schedule
):
    raw_inbox = Inbox(spark, tmp_path / "raw", schemas.RAW_TICKS_SCHEMA)
    history = lake.history.import_rows(ticks)
    for price in ("1", "2"):
        raw_inbox.send(
            make_raw_batch(
                1, "2025-01-01", ("S0", "0", "2024-01-01"), ("S0", price, "2024-01-01")
            )
        )
        with rows_read(spark, tmp_path) as scanned_rows:
            stream_distinct_ticks(
                raw_inbox.stream, history, schedule
            ).awaitTermination()
    assert 0 < scanned_rows.count < ROWS / 8 and history.read().count() == ROWS + 2


def test_band_alerts_read_daily_table_once_per_version(spark, lake, tmp_path):
    daily = lake.daily.import_rows(
        spark.range(ROWS).selectExpr(
            "'S' || id % 400 AS company",
            "date_add(DATE '2022-01-01', int(id div 400)) AS close_date",
            "1 + id div 400 AS close_price",
            "year(close_date) AS p_year",
        )
    )
    lookup = alerts.CloseLookup(daily.read)
    lookup.in_force_on([])
    ticks_df = make_history_df(
        spark, ("S0", 5000, "2022-01-11"), ("S0", 5000, "2030-01-01")
    )
    with rows_read(spark, tmp_path) as scanned_rows:
        closes_df = lookup.in_force_on(
            [row.produced_at.date() for row in ticks_df.collect()]
        )
        breaches = to_multiset(
            alerts.detect_band_breaches(ticks_df, closes_df, 10), "previous_close"
        )
    assert breaches == {(10,): 1, (1000,): 1} and 0 < scanned_rows.count < ROWS / 8


def test_delivery_check_scans_only_hours_in_batch(spark, ticks, tmp_path, schedule):
    records_inbox = Inbox(spark, tmp_path / "records", RECORDS_SCHEMA)
    history_inbox = Inbox(spark, tmp_path / "history", schemas.HISTORY_SCHEMA)
    check = DeliveryCheck(spark, str(tmp_path / "check"))
    morning_df = ticks.filter("price < 600")
    morning_df.write.mode("append").parquet(history_inbox.folder)
    records_inbox.send(
        [
            (n, "S0", make_tick_json(0, "2024-01-01").encode(), at("2024-01-01"))
            for n in range(500)
        ]
    )
    check.start(records_inbox.stream, history_inbox.stream, schedule).awaitTermination()
    existing_dirs = check.verdicts.version().folders
    evening_ts = at("2024-01-01 20:00")

    records_inbox.send(
        [(500, "S0", make_tick_json(7, str(evening_ts)).encode(), evening_ts)]
    )
    history_inbox.send([("S0", 7, evening_ts, evening_ts, 2024)])
    with rows_read(spark, tmp_path, str(tmp_path / "check")) as scanned_rows:
        check.start(
            records_inbox.stream, history_inbox.stream, schedule
        ).awaitTermination()
    assert 0 < scanned_rows.count < 10 and set(existing_dirs) < set(
        check.verdicts.version().folders
    )
    assert to_multiset(check.verdicts.read(), "delivered") == {(True,): 501}


def test_skewed_symbol_is_sorted_across_multiple_tasks(spark, lake):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    skewed_df = session.range(4000).selectExpr(
        "id AS record_id",
        "TIMESTAMP_NTZ '2024-01-01' AS arrived_at",
        "'A' AS symbol",
        "100 + id % 2 * 100 AS price",
        "arrived_at + id * INTERVAL 1 SECOND AS produced_at",
    )
    partition_sizes = to_multiset(
        alerts.detect_price_jumps(skewed_df, lake.snapshot.read(), 10),
        spark_partition_id(),
    )
    assert partition_sizes.total() == 3999 and max(partition_sizes.values()) < 1500


def test_blocks_without_overlapping_dates_are_not_paired(spark):
    closes_df = spark.range(9 * 70).selectExpr(
        "string(id div 70) AS company",
        "date_add(DATE '2020-01-01', int(id)) AS close_date",
        "1 + id AS close_price",
    )
    pairs_df = block_pairs(closes_df, min_days=60, block_size=1)
    assert to_multiset(pairs_df, col("left.block") == col("right.block")) == {
        (True,): 9
    }
