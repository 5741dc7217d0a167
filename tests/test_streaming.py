"""Test streaming jobs on synthetic data, including recovery from a crash before checkpointing."""

import json
import os
from dataclasses import replace

import pytest

from pricelake import schemas
from pricelake.errors import MissingSettingError, TableConflictError
from pricelake.functions.times import utc_now
from pricelake.operators.cleaning import cast_ticks
from pricelake.sources.records import FolderStream, decode_records, publish_ticks
from pricelake.streaming import alerts, last_batch, loads, summaries, transport
from pricelake.streaming.delivery_check import DeliveryCheck
from tests.support import (
    Inbox,
    at,
    to_multiset,
    make_raw_batch,
    wait_for_stream,
    make_daily_df,
    make_history_df,
    write_file,
    stopped_at_publish,
)


@pytest.fixture
def raw(spark, tmp_path):
    return Inbox(spark, tmp_path / "raw", schemas.RAW_TICKS_SCHEMA)


@pytest.fixture
def records(spark, tmp_path):
    schema = "record_id bigint, key string, value binary, arrived_at timestamp_ntz"
    return Inbox(spark, tmp_path / "records", schema)


def make_tick_json(price, timestamp):
    return json.dumps({"symbol": "A", "price": price, "produced_at": timestamp})


def make_record(record_id, price, timestamp):
    return record_id, "A", make_tick_json(price, timestamp).encode(), at(timestamp)


def crash_and_resume(start_query, table):
    """Fail the query right after it writes to ``table``, then restart it to replay the batch."""
    with stopped_at_publish(table, after=True):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_tick_files_load_exactly_once_in_rate_limited_batches(lake, tmp_path, schedule):
    def start_query(schedule=schedule):
        input_dir = str(tmp_path / "in")
        return loads.stream_tick_files(
            input_dir, lake.history, schedule, lake.snapshot, max_files=2
        )

    for n in range(3):
        write_file(
            tmp_path / "in" / f"hour={n}" / "ticks.json",
            make_tick_json(n, f"202{n}-01-01"),
        )
    crash_and_resume(start_query, lake.history)
    assert to_multiset(lake.history.read(), "price") == {(0,): 1, (1,): 1, (2,): 1}
    assert sorted(to_multiset(lake.history.read(), "etl_loading_ts").values()) == [1, 2]
    assert to_multiset(lake.snapshot.read(), "price") == {(2,): 1}

    start_query(schedule.of("anew")).awaitTermination()
    assert lake.history.read().count() == 6


def test_late_tick_does_not_overwrite_newer_price(lake, raw, schedule):
    def start_query():
        return loads.stream_latest_prices(raw.stream, lake.snapshot, schedule)

    raw.send(
        make_raw_batch(
            1, "2025-01-01", ("A", "5", "2024-06-01"), ("B", "1", "2024-06-01")
        )
    )
    crash_and_resume(start_query, lake.snapshot)
    raw.send(make_raw_batch(2, "2025-01-02", ("A", "9", "2019-01-01")))
    start_query().awaitTermination()
    assert to_multiset(lake.snapshot.read(), "symbol", "price") == {
        ("A", 5): 1,
        ("B", 1): 1,
    }
    assert len(to_multiset(lake.snapshot.read(), "etl_loading_ts")) == 1


def test_ticks_are_deduplicated_across_restarts(spark, lake, raw, schedule):
    def start_query():
        return loads.stream_distinct_ticks(raw.stream, lake.history, schedule)

    raw.send(
        make_raw_batch(
            1, "2025-01-01", (None, "5", "2019-01-01"), ("A", "5", "2024-06-01")
        )
    )
    crash_and_resume(start_query, lake.history)
    lake.history.append(make_history_df(spark, ("B", 1, "2020-01-01", 2021)))
    raw.send(
        make_raw_batch(
            2, "2025-01-02", (None, "5.9", "2019-01-01"), ("B", "1", "2020-01-01")
        )
    )
    start_query().awaitTermination()
    assert lake.history.read().count() == 3
    assert lake.history.version().notes == {}


def test_last_batch_snapshot_ignores_older_and_invalid_batches(
    spark, raw, tmp_path, schedule
):
    table = last_batch.get_last_batch_table(spark, str(tmp_path / "last"))
    for rows in (
        make_raw_batch(
            1, "2025-01-02", ("A", "1", "2024-01-01"), ("A", "1", "2024-01-01")
        ),
        make_raw_batch(2, "2025-01-01", ("A", "2", "2024-01-01")),
        make_raw_batch(
            3, "2025-01-03", ("A", "3", "2024-01-01"), ("A", None, "2024-01-01")
        ),
    ):
        raw.send(rows)
        last_batch.stream_last_batch(raw.stream, table, schedule).awaitTermination()
    assert to_multiset(table.read(), "price") == {(1,): 2}


@pytest.mark.parametrize("prices", ["12", "1x", "x2"])
def test_split_batch_is_merged_or_raises_if_invalid(
    spark, raw, tmp_path, schedule, prices
):
    def start_query():
        return last_batch.stream_last_batch(raw.stream, table, schedule)

    table = last_batch.get_last_batch_table(spark, str(tmp_path / "last"))
    first, second = make_raw_batch(
        1, "2025-01-01", *(("A", price, "2024-01-01") for price in prices)
    )
    raw.send([first])
    start_query().awaitTermination()
    raw.send([second])
    if prices.isdigit():
        crash_and_resume(start_query, table)
        assert to_multiset(table.read(), "price") == {(1,): 1, (2,): 1}
    else:
        with pytest.raises(Exception, match="SplitBatchError"):
            start_query().awaitTermination()


@pytest.mark.parametrize("max_files, loads_made", [(1, 5), (2, 3), (None, 1)])
def test_files_with_same_mtime_load_identically_for_any_batch_size(
    lake, tmp_path, schedule, max_files, loads_made
):
    for n in (3, 1, 5, 2, 4):
        path = write_file(
            tmp_path / "in" / f"{n}.csv", f"company,date,close_price\nA,01/02/2024,{n}"
        )
        os.utime(path, (10**9, 10**9))
    reports = []
    options = {"on_report": reports.append, "date_formats": ["MM/dd/yyyy"]}
    query = loads.stream_daily_files(
        str(tmp_path / "in"), lake.daily, schedule, max_files, **options
    )
    query.awaitTermination()
    assert (
        to_multiset(lake.daily.read(), "close_price") == {(1,): 1}
        and len(reports) == loads_made
    )


def test_late_tick_updates_bar_without_rewriting_other_partitions(
    spark, raw, tmp_path, schedule
):
    bars = summaries.LiveBars(spark, str(tmp_path / "bars"))
    raw.send(
        make_raw_batch(
            1, "2025-01-01", ("A", "5", "2020-01-01 10:04:00"), ("A", "1", "2024-01-01")
        )
    )
    bars.start(cast_ticks(raw.stream), schedule).awaitTermination()
    other_day_dirs = bars.table.version().folders_of(["2024-01-01"])

    raw.send(make_raw_batch(2, "2025-01-02", ("A", "7", "2020-01-01 10:00:00")))
    crash_and_resume(lambda: bars.start(cast_ticks(raw.stream), schedule), bars.table)
    actual_bars = to_multiset(
        bars.table.read(), "open_price", "close_price", "tick_count"
    )
    assert actual_bars == {(7, 5, 2): 1, (1, 1, 1): 1}
    assert (
        other_day_dirs
        and bars.table.version().folders_of(["2024-01-01"]) == other_day_dirs
    )


def test_late_ticks_merge_sessions_across_midnight(spark, raw, tmp_path, schedule):
    sessions = summaries.FeedSessions(spark, str(tmp_path / "sessions"))
    batches = [
        (
            ["2023-12-31 23:47:00", "2023-12-31 23:57:00", "2024-01-01 00:07:01"],
            [1, 1, 1],
        ),
        (["2024-01-01 00:02:00"], [1, 1, 2]),
        (["2023-12-31 23:52:00"], [1, 4]),
    ]
    for timestamps, expected_counts in batches:
        raw.send(
            make_raw_batch(1, "2025-01-01", *(("A", "1", ts) for ts in timestamps))
        )
        sessions.start(cast_ticks(raw.stream), schedule).awaitTermination()
        assert (
            sorted(row.tick_count for row in sessions.table.read().collect())
            == expected_counts
        )


def test_jobs_handle_calendar_boundary_timestamps(
    spark, lake, records, tmp_path, schedule
):
    job_classes = (
        summaries.LiveBars,
        summaries.SlidingAverages,
        summaries.FeedSessions,
    )
    jobs = {
        cls.__name__: cls(spark, str(tmp_path / cls.__name__)) for cls in job_classes
    }
    table = alerts.get_band_alert_table(spark, str(tmp_path / "alerts"))
    lake.daily.append(make_daily_df(spark, ("A", "1582-10-09", 100)))
    timestamps = ["0001-01-01 00:00:00", "1582-10-10 12:00:00", "9999-12-31 23:59:59"]
    for id_offset in (0, 3):
        records.send(
            [make_record(id_offset + n, 5, ts) for n, ts in enumerate(timestamps)]
        )
        ticks = decode_records(records.stream)
        queries = [job.start(ticks, schedule.of(name)) for name, job in jobs.items()]
        queries += [
            alerts.stream_band_alerts(records.stream, lake.daily.read, table, schedule)
        ]
        for query in queries:
            query.awaitTermination()
    counts = [to_multiset(job.table.read(), "tick_count") for job in jobs.values()]
    assert counts == [{(2,): 3}, {(2,): 9}, {(2,): 3}]
    assert table.read().count() == 4


def test_band_alerts_are_idempotent_and_use_new_closes(
    spark, lake, records, tmp_path, schedule
):
    def start_query():
        return alerts.stream_band_alerts(
            records.stream, lake.daily.read, table, schedule
        )

    table = alerts.get_band_alert_table(spark, str(tmp_path / "alerts"))
    lake.daily.append(
        make_daily_df(spark, ("A", "2019-01-01", 500), ("A", "2020-01-01", 100))
    )
    records.send([make_record(1, 110, "2024-01-02"), make_record(2, 111, "2024-01-02")])
    crash_and_resume(start_query, table)
    lake.daily.append(make_daily_df(spark, ("A", "2024-01-02", 200)))
    records.send([make_record(3, 100, "2024-01-02"), make_record(4, 100, "2024-01-03")])
    start_query().awaitTermination()
    assert to_multiset(table.read(), "record_id", "direction") == {
        (2, "above"): 1,
        (4, "below"): 1,
    }


@pytest.mark.parametrize("stop", ["alerts", "prices"])
def test_price_jump_state_persists_across_restarts(
    spark, lake, records, tmp_path, schedule, stop
):
    def start_query():
        return alerts.stream_price_jumps(records.stream, lake.snapshot, table, schedule)

    table = alerts.get_jump_alert_table(spark, str(tmp_path / "alerts"))
    records.send([make_record(1, 100, "2024-01-02")])
    start_query().awaitTermination()
    records.send([make_record(2, 111, "2024-01-03"), make_record(3, 999, "2024-01-01")])
    crash_and_resume(start_query, table if stop == "alerts" else lake.snapshot)
    assert to_multiset(table.read(), "record_id", "previous_price") == {(2, 100): 1}


def test_delivery_check_streams_table_with_native_spark_scans(
    spark, lake, records, tmp_path, schedule, monkeypatch
):
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", None)
    check = DeliveryCheck(spark, str(tmp_path / "check"))
    produced_at = "2024-01-01 23:30:00"
    loaded_at = at("2024-01-02 00:10:00")
    records.send([make_record(price, price, produced_at) for price in (1, 2, 3)])
    for price in (1, 2):
        row = ("A", price, at(produced_at), loaded_at, 2024)
        lake.history.append(spark.createDataFrame([row], schemas.HISTORY_SCHEMA))
        check.follow(records.stream, lake.history, schedule).awaitTermination()
    results = to_multiset(check.verdicts.read(), "record_id", "delivered")
    assert results == {(1, True): 1, (2, True): 1, (3, False): 1}
    assert (
        check.verdicts.version().notes == {"period": "day"}
        and not check.loads.version().notes
    )


@pytest.mark.parametrize("records_first", [True, False])
def test_delivery_results_are_independent_of_stream_arrival_order(
    spark, records, tmp_path, schedule, records_first
):
    history = Inbox(spark, tmp_path / "history", schemas.HISTORY_SCHEMA)
    check = DeliveryCheck(spark, str(tmp_path / "check"))
    produced_at = "2024-01-01 23:30:00"
    load_times = {1: at("2024-01-02 00:30:00"), 2: at("2024-01-02 00:30:01")}
    batches = [
        (records, [make_record(price, price, produced_at) for price in (1, 2, 3)]),
        (
            history,
            [
                ("A", price, at(produced_at), ts, 2024)
                for price, ts in load_times.items()
            ],
        ),
    ]
    for source, rows in batches if records_first else reversed(batches):
        source.send(rows)
        crash_and_resume(
            lambda: check.start(records.stream, history.stream, schedule),
            check.verdicts,
        )
    results = dict(check.verdicts.read().select("record_id", "loaded_at").collect())
    assert results == {1: load_times[1], 2: None, 3: None}
    assert check.verdicts.read().count() == 3


def test_undecodable_records_are_quarantined(spark, records, tmp_path, schedule):
    staging_dir = str(tmp_path / "staging")
    quarantine_dir = str(tmp_path / "aside")
    records.send(
        [
            (n, "A", value, at("2024-01-01"))
            for n, value in enumerate([b"a", b"\xff", b"b"])
        ]
    )
    for _ in range(2):
        for query in transport.deliver_records(
            records.stream, staging_dir, quarantine_dir, schedule
        ):
            query.awaitTermination()
    assert to_multiset(spark.read.text(staging_dir)) == {("a",): 1, ("b",): 1}
    assert to_multiset(spark.read.parquet(quarantine_dir), "record_id") == {(1,): 1}


def test_publish_shards_by_key_and_reports_counts(spark, tmp_path):
    stream = FolderStream(str(tmp_path / "stream"), shards=4)
    ticks = make_history_df(
        spark, *((f"S{n % 20}", n, "2024-01-01") for n in range(100))
    )
    assert publish_ticks(ticks, stream) == {
        "FailedRecordCount": 0,
        "SuccessRecordCount": 100,
    }
    publish_ticks(ticks, stream, newline=False)
    published = stream.read(spark).collect()
    assert len({(row.key, row.shard) for row in published}) == 20
    assert len({row.shard for row in published}) == 4
    assert len({row.record_id for row in published}) == 200
    assert all(
        abs(utc_now() - row.arrived_at).total_seconds() < 1800 for row in published
    )
    assert sum(row.value.endswith(b"}\n") for row in published) == 100
    assert sum(row.value.endswith(b"}") for row in published) == 100
    with pytest.raises(MissingSettingError):
        publish_ticks(ticks, "")


def test_pipeline_streams_end_to_end_from_empty_directories(
    spark, lake, raw, tmp_path, schedule
):
    continuous = replace(schedule, every="0 seconds")
    stream = FolderStream(str(tmp_path / "stream"))
    staging_dir = str(tmp_path / "staging")
    queries = [transport.publish_stream(raw.stream, stream, continuous.of("publish"))]
    try:
        published = stream.read(spark, streaming=True)
        queries += transport.deliver_records(
            published, staging_dir, str(tmp_path / "aside"), continuous
        )
        queries += [
            loads.stream_tick_files(
                staging_dir, lake.history, continuous.of("load"), lake.snapshot
            )
        ]
        for price in (1, 2):
            raw.send(
                make_raw_batch(
                    price, "2025-01-01", ("A", str(price), f"202{price}-01-01")
                )
            )
            for query in queries:
                wait_for_stream(query)
            assert to_multiset(lake.snapshot.read(), "price") == {(price,): 1}
    finally:
        for query in queries:
            query.stop()
    assert lake.history.read().count() == 2


def test_batch_and_streaming_publishers_cannot_share_directory(
    spark, raw, tmp_path, schedule
):
    ticks = make_history_df(spark, ("A", 1, "2024-01-01"))
    stream_sink = FolderStream(str(tmp_path / "a"))
    batch_sink = FolderStream(str(tmp_path / "b"))
    transport.publish_stream(raw.stream, stream_sink, schedule).awaitTermination()
    publish_ticks(ticks, batch_sink)
    with pytest.raises(TableConflictError):
        publish_ticks(ticks, stream_sink)
    with pytest.raises(TableConflictError):
        transport.publish_stream(raw.stream, batch_sink, schedule)
