"""Test tick loading and failure recovery using synthetic files with deliberately invalid rows."""

import json
from dataclasses import astuple
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from pricelake import handlers, schemas
from pricelake.errors import BadValueError, MissingTableError
from pricelake.plans import snapshot, tick_load
from pricelake.plans.corrections import replay_missing_ticks
from pricelake.plans.quarantine import load_ticks_with_quarantine, tick_quarantine_table
from pricelake.sources.objects import make_bucket_store, write_files
from pricelake.sources.records import encode_records
from pricelake.sources.table import LoadId
from pricelake.sources.tick_files import (
    export_ticks_json,
    parse_ticks_with_extras,
    parse_unframed_ticks,
)
from tests.support import (
    at,
    to_multiset,
    make_raw_batch,
    list_files_recursive,
    make_history_df,
    write_file,
    stopped_at_publish,
)

NOW, LATER = at("2025-04-01"), at("2025-04-02")
FIRST_FILE_TEXT = """\
{"symbol": "AAA", "price": 223, "produced_at": "2024-12-31 23:59:59"}
{"symbol": "AAA", "price": 225, "produced_at": "2025-01-01 00:00:01"}
{"symbol": "BBB", "price": "444.7", "produced_at": "2024-06-01 10:00:00"}
{"symbol": "CCC", "price": 140, "produced_at": "2025-01-01 00:00:01"}
"""
SECOND_FILE_TEXT = """\
{"symbol": "AAA", "price": 200, "produced_at": "2024-07-01 12:00:00"}
{"symbol": "CCC", "price": 150, "produced_at": "2025-01-01 00:00:01", "lot": {"n":  1}}
{"symbol": "DDD", "price": "abc", "produced_at": "2025-01-02 09:00:00"}
{"symbol": "EEE", "price": 647, "produced_at": "bad"}
{"price": 10, "produced_at": "2025-01-02 09:00:00"}
{oops
"""
EXPECTED_LATEST_PRICES = {
    ("AAA", 225): 1,
    ("BBB", 444): 1,
    ("CCC", 150): 1,
    (None, 10): 1,
}


@pytest.fixture
def load(lake, tmp_path):
    def run_load(text, load_time=NOW, **options):
        paths = [write_file(tmp_path / "in" / f"{len(text)}.json", text)]
        return tick_load.load_tick_files(
            paths, lake.history, lake.snapshot, load_time, **options
        )

    return run_load


def make_notification(*keys):
    return {
        "Records": [
            {"s3": {"bucket": {"name": "in"}, "object": {"key": key}}} for key in keys
        ]
    }


def test_load_appends_history_and_updates_load_time_on_all_snapshot_rows(lake, load):
    assert astuple(load(FIRST_FILE_TEXT))[:6] == ("success", 4, 0, 0, 0, 4)
    assert astuple(load(SECOND_FILE_TEXT, LATER))[:6] == (
        "success with warning",
        6,
        2,
        1,
        0,
        3,
    )
    assert to_multiset(lake.history.read(), "p_year") == {(2024,): 3, (2025,): 4}
    assert (
        to_multiset(lake.snapshot.read(), "symbol", "price") == EXPECTED_LATEST_PRICES
    )
    assert to_multiset(lake.snapshot.read(), "etl_loading_ts") == {(LATER,): 4}


def test_empty_input_leaves_both_tables_untouched(load, tmp_path):
    load(FIRST_FILE_TEXT)
    files_before = list_files_recursive(tmp_path / "lake")
    assert astuple(load(" \n"))[:2] == ("success with warning", 0)
    assert list_files_recursive(tmp_path / "lake") == files_before


def test_input_without_valid_ticks_leaves_both_tables_untouched(lake, load):
    assert astuple(load("{oops"))[:6] == ("success with warning", 1, 1, 0, 0, 0)
    assert lake.history.version().number == lake.snapshot.version().number == 0


def test_strict_load_is_all_or_nothing(lake, load):
    load(FIRST_FILE_TEXT, strict=True)
    with pytest.raises(BadValueError):
        load(SECOND_FILE_TEXT, strict=True)
    assert lake.history.read().count() == 4


@pytest.mark.parametrize("arrow_knows_store", [True, False])
def test_load_reports_counts_per_staged_file(
    spark, lake, tmp_path, monkeypatch, arrow_knows_store
):
    if not arrow_knows_store:
        monkeypatch.setattr(
            "pricelake.sources.objects.open_store", mock.Mock(side_effect=OSError)
        )
    files = {
        "a b+5%.json": FIRST_FILE_TEXT,
        "second.json": SECOND_FILE_TEXT,
        "empty.json": "",
    }
    staging_dir = str(tmp_path / "by hand")
    write_files(
        spark.createDataFrame(files.items(), "file_name string, file_text string"),
        staging_dir,
    )
    report = tick_load.load_each_file([staging_dir], lake.history, lake.snapshot, NOW)
    assert to_multiset(report, "ingested", "records_appended") == {
        (4, 4): 1,
        (6, 3): 1,
        (0, 0): 1,
    }
    assert (
        to_multiset(lake.snapshot.read(), "symbol", "price") == EXPECTED_LATEST_PRICES
    )


def test_unreadable_snapshot_fails_load_before_append(lake, load, tmp_path):
    load(FIRST_FILE_TEXT)
    (folder,) = lake.snapshot.version().folders
    (tmp_path / "lake" / "latest_prices" / folder).rename(tmp_path / "misplaced")
    with pytest.raises(AnalysisException):
        load(SECOND_FILE_TEXT)
    assert lake.history.read().count() == 4


def test_retry_completes_partial_load_exactly_once(lake, load, tmp_path):
    load(FIRST_FILE_TEXT)
    snapshot_before = to_multiset(lake.snapshot.read())
    with stopped_at_publish(lake.snapshot):
        load(SECOND_FILE_TEXT, load=LoadId("second"))
    assert to_multiset(lake.snapshot.read()) == snapshot_before

    assert load(SECOND_FILE_TEXT, load=LoadId("second")).already_present == 3
    assert lake.history.read().count() == 7
    assert (
        to_multiset(lake.snapshot.read(), "symbol", "price") == EXPECTED_LATEST_PRICES
    )
    files_after_retry = list_files_recursive(tmp_path)
    load(SECOND_FILE_TEXT, LATER, load=LoadId("second"))
    assert list_files_recursive(tmp_path) == files_after_retry


def test_snapshot_is_rebuilt_only_after_history_rewrite(spark, lake, load, monkeypatch):
    load(FIRST_FILE_TEXT)
    with monkeypatch.context() as patch:
        patch.delattr(snapshot, "latest_prices")
        load(SECOND_FILE_TEXT)
    lake.history.replace(make_history_df(spark, ("AAA", 1, "2020-01-01")))
    snapshot.refresh_snapshot(lake.history, lake.snapshot, NOW)
    assert to_multiset(lake.snapshot.read(), "symbol", "price") == {("AAA", 1): 1}


def test_existing_rows_remain_readable_after_adding_extra_fields(lake, load):
    load(FIRST_FILE_TEXT.replace("\n", ""), parse=parse_unframed_ticks)
    load(SECOND_FILE_TEXT, parse=parse_ticks_with_extras)
    extras = {row.price: row.extra_fields for row in lake.history.read().collect()}
    assert (len(extras), extras[223], extras[200], extras[150]) == (
        7,
        None,
        {},
        {"lot": '{"n":  1}'},
    )


def test_rejected_batches_are_reported_and_invalid_rows_quarantined(
    spark, lake, tmp_path
):
    rows = make_raw_batch(
        1, "2025-01-01", ("A", "1", "2024-01-01"), ("A", "x", "y"), ("A", "2", "y")
    )
    rows += make_raw_batch(2, "2025-01-01", (None, "3", "2024-01-01"))
    raw_df = spark.createDataFrame(rows, schemas.RAW_TICKS_SCHEMA)
    rejected_batches = tick_load.rejected_batches_table(
        spark, str(tmp_path / "refusals")
    )
    tick_load.load_ticks_strict(raw_df, lake.history, rejected_batches, NOW)
    assert to_multiset(rejected_batches.read(), "batch_id", "first_bad_line") == {
        (1, 2): 1
    }
    assert to_multiset(lake.history.read(), "price") == {(3,): 1}

    quarantine = tick_quarantine_table(spark, str(tmp_path / "quarantine"))
    with stopped_at_publish(lake.history):
        load_ticks_with_quarantine(raw_df, lake.history, quarantine, NOW, LoadId("raw"))
    load_ticks_with_quarantine(raw_df, lake.history, quarantine, NOW, LoadId("raw"))
    assert to_multiset(quarantine.read(), "price", "reason") == {
        ("x", "bad_price"): 1,
        ("2", "bad_time"): 1,
    }
    assert to_multiset(lake.history.read(), "price") == {(1,): 1, (3,): 2}


def test_replay_appends_only_missing_occurrences(spark, lake):
    tick = (None, 5, "2024-01-01")
    lake.history.append(make_history_df(spark, (*tick, 2020)))
    records = encode_records(make_history_df(spark, tick, tick, tick))
    replay_missing_ticks(records, lake.history, lake.snapshot, NOW)
    assert replay_missing_ticks(records, lake.history, lake.snapshot, NOW).isEmpty()
    assert to_multiset(lake.history.read(), "p_year") == {(2020,): 1, (2024,): 2}
    assert to_multiset(lake.snapshot.read(), "price") == {(5,): 1}


def test_json_export_round_trips(spark, lake, tmp_path):
    symbols = [None, "", ' "a"\n}{ ', "株\U0001d400"]
    ticks = make_history_df(
        spark, *((s, 2**63 - 1, "2024-03-10 02:30") for s in symbols), loaded=str(NOW)
    )
    export_ticks_json(ticks, str(tmp_path / "export"))
    tick_load.load_tick_files(
        [str(tmp_path / "export")], lake.history, lake.snapshot, NOW
    )
    assert to_multiset(lake.history.read()) == to_multiset(ticks)


def test_handlers_load_only_objects_listed_in_event(lake, load, tmp_path):
    store = make_bucket_store(f"file://{tmp_path}/")
    write_file(tmp_path / "in" / "a b=ü%.json", SECOND_FILE_TEXT)
    write_file(
        tmp_path / "in" / "closes.csv", "company,date,close_price\nA,2024-01-02,1"
    )
    write_file(tmp_path / "outside.json", FIRST_FILE_TEXT)
    key = "a+b%3D%C3%BC%25.json"
    with pytest.raises(MissingTableError):
        handlers.on_tick_notification(make_notification(key), lake, store)
    load(FIRST_FILE_TEXT)

    def invoke_handler(*bodies):
        event = {"Records": [{"body": json.dumps(body)} for body in bodies]}
        return handlers.on_tick_messages(event, lake, store)["status"]

    assert invoke_handler({"Event": "s3:TestEvent"}) == "no_messages"
    assert (
        invoke_handler(make_notification(key), make_notification("absent")) == "failed"
    )
    assert invoke_handler(make_notification("../outside.json")) == "failed"
    report = handlers.on_tick_notification(make_notification(key, key), lake, store)
    assert (report["ingested"], report["records_appended"]) == (6, 3)
    assert lake.history.read().count() == 7
    assert (
        to_multiset(lake.snapshot.read(), "symbol", "price") == EXPECTED_LATEST_PRICES
    )

    report = handlers.on_daily_notification(
        make_notification("closes.csv"), lake, store
    )
    assert (report["status"], lake.daily.read().count()) == ("success", 1)
