"""Test daily loads and corrections, using synthetic files with deliberately invalid rows."""

import os
from dataclasses import astuple

import pytest
from pyspark.errors import AnalysisException

from pricelake import schemas
from pricelake.errors import BadValueError, MissingSettingError
from pricelake.plans.corrections import backfill_daily, upsert_daily
from pricelake.plans.daily_load import BY_RECEIPT, load_daily, load_daily_files
from pricelake.sources.daily_files import export_daily_csv
from pricelake.streaming.loads import stream_daily_files
from tests.support import (
    at,
    to_multiset,
    make_raw_batch,
    make_daily_df,
    list_files_recursive,
    make_history_df,
    write_file,
    stopped_at_publish,
)

HEADER = "company,date,close_price\n"
EXISTING_CLOSES = [
    ("AAA", "2023-12-29", 220),
    ("BBB", "2024-01-02", 440),
    (None, "2024-01-02", 50),
]
INCOMING_CSV = HEADER + (
    "AAA,2023-12-29,999\nAAA,2024-01-02,223\nCCC,2022-03-01,143.9\nDDD,2024-01-02,-7.9\n"
    "EEE,2024-01-02,abc\nFFF,2024-02-30,265\nGGG,bad,\nHHH,2024-01-02,276\nHHH,2024-01-02,277\n"
    ",2024-01-02,51\n"
)
EXPECTED_NEW_CLOSES = [
    ("AAA", "2024-01-02", 223),
    ("CCC", "2022-03-01", 143),
    ("DDD", "2024-01-02", -7),
    ("HHH", "2024-01-02", 276),
    ("HHH", "2024-01-02", 277),
]


def test_appends_only_new_keys_and_reload_is_noop(spark, lake, tmp_path):
    lake.daily.import_rows(make_daily_df(spark, *EXISTING_CLOSES))
    path = write_file(tmp_path / "in.csv", INCOMING_CSV)
    assert astuple(load_daily_files([path], lake.daily))[:6] == (
        "success with warning",
        10,
        2,
        1,
        2,
        5,
    )
    assert to_multiset(lake.daily.read()) == to_multiset(
        make_daily_df(spark, *EXISTING_CLOSES, *EXPECTED_NEW_CLOSES)
    )

    files_before = list_files_recursive(tmp_path)
    assert load_daily_files([path], lake.daily).already_present == 7
    assert list_files_recursive(tmp_path) == files_before


def test_valid_initial_load_creates_table(lake, tmp_path):
    report = load_daily_files(
        [write_file(tmp_path / "in.csv", HEADER + "NA,2024-01-02,1")], lake.daily
    )
    assert (report.status, report.records_appended) == ("success", 1)
    assert to_multiset(lake.daily.read(), "company", "p_year") == {("NA", 2024): 1}


@pytest.mark.parametrize("text", ["", HEADER])
def test_empty_file_reports_warning(lake, tmp_path, text):
    report = load_daily_files([write_file(tmp_path / "in.csv", text)], lake.daily)
    assert (report.status, report.ingested) == ("success with warning", 0)
    assert not (tmp_path / "lake").exists()


def test_strict_load_raises_on_invalid_values_but_allows_null_prices(lake, tmp_path):
    with pytest.raises(BadValueError):
        load_daily_files(
            [write_file(tmp_path / "bad.csv", INCOMING_CSV)], lake.daily, strict=True
        )
    load_daily_files(
        [write_file(tmp_path / "in.csv", HEADER + "A,2024-1-2,")],
        lake.daily,
        strict=True,
    )
    assert to_multiset(lake.daily.read(), "company", "close_price") == {("A", None): 1}


def test_missing_input_fails(lake, tmp_path):
    with pytest.raises(MissingSettingError):
        load_daily_files([], lake.daily)
    with pytest.raises(AnalysisException):
        load_daily_files([str(tmp_path / "absent.csv")], lake.daily)


@pytest.mark.parametrize("order", [(), BY_RECEIPT])
def test_null_company_rows_are_always_appended_without_null_safe_matching(
    spark, lake, order
):
    rows = make_raw_batch(
        1, "2025-01-01", (None, "2024-01-02", "1"), ("A", "2024-01-02", "1")
    )
    rows += make_raw_batch(2, "2025-01-02", (None, "2024-01-02", "2"))
    raw_df = spark.createDataFrame(rows, schemas.RAW_DAILY_SCHEMA)
    reports = [
        load_daily(raw_df, lake.daily, order, nulls_match=False) for _ in range(2)
    ]
    assert [report.records_appended for report in reports] == [3, 2]


@pytest.mark.parametrize("max_files", [1, None])
def test_oldest_file_takes_precedence_for_any_batch_size(
    lake, tmp_path, schedule, max_files
):
    def write_input_file(name, price):
        path = write_file(
            tmp_path / "in" / name,
            f"{HEADER}A,2024-01-02,{price}\nB,202{price}-01-02,9",
        )
        os.utime(path, (price, price))

    def run_stream():
        input_dir = str(tmp_path / "in")
        listener = reports.append
        query = stream_daily_files(
            input_dir, lake.daily, schedule, max_files, on_report=listener
        )
        query.awaitTermination()

    reports = []
    write_input_file("z [1] 5%.csv", 1)
    write_input_file("desk=2/a.csv", 2)
    with stopped_at_publish(lake.daily, after=True):
        run_stream()
    write_input_file("b.csv", 3)
    run_stream()
    assert to_multiset(lake.daily.read(), "company", "close_price") == {
        ("A", 1): 1,
        ("B", 9): 3,
    }
    assert reports[0].records_appended == 0
    assert sum(report.ingested for report in reports) == 6


@pytest.mark.parametrize("line_end", ["\n", "\r"])
def test_csv_export_round_trips(spark, lake, tmp_path, line_end):
    names = [
        " A ",
        'Q,"x"',
        '"',
        "NA",
        "株",
        "#1",
        "a\\",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\ufeffA",
        None,
    ]
    daily_df = make_daily_df(spark, *((name, "2024-01-02", -(2**63)) for name in names))
    export = export_daily_csv(
        daily_df, str(tmp_path), at("2025-04-01 01:02:03"), line_end
    )
    assert (export.name, export.rows) == ("20250401010203", len(names))
    for part_file in (tmp_path / export.name).glob("*.csv"):
        assert part_file.read_bytes().startswith(
            HEADER.replace("\n", line_end).encode()
        )
    load_daily_files([export.path], lake.daily)
    assert to_multiset(lake.daily.read()) == to_multiset(daily_df)


def test_upsert_is_retryable_and_rewrites_only_affected_partitions(spark, lake):
    existing_rows = [
        ("A", "2023-01-02", 1),
        ("A", "2023-01-02", 2),
        ("A", "2024-01-02", None),
    ]
    lake.daily.import_rows(make_daily_df(spark, *existing_rows))
    raw_df = spark.createDataFrame(
        make_raw_batch(1, "2025-01-01", ("A", "2024-01-02", "7")),
        schemas.RAW_DAILY_SCHEMA,
    )
    with stopped_at_publish(lake.daily):
        upsert_daily(raw_df, lake.daily)
    assert to_multiset(lake.daily.read()) == to_multiset(
        make_daily_df(spark, *existing_rows)
    )

    upsert_daily(raw_df, lake.daily)
    assert to_multiset(lake.daily.read(), "close_price", "outcome") == {
        (2, "kept"): 1,
        (7, "updated"): 1,
    }
    unaffected_dirs = lake.daily.version().folders_of([2023])
    upsert_daily(raw_df, lake.daily)
    assert to_multiset(lake.daily.read(), "close_price", "outcome") == {
        (2, "kept"): 1,
        (7, "kept"): 1,
    }
    assert lake.daily.version().folders_of([2023]) == unaffected_dirs

    lake.daily.append(make_daily_df(spark, ("A", "2023-01-02", 3, 2020)))
    upsert_daily(raw_df, lake.daily)
    assert to_multiset(lake.daily.read(), "close_price", "p_year") == {
        (3, 2023): 1,
        (7, 2024): 1,
    }


def test_backfill_is_idempotent(spark, lake):
    history_df = make_history_df(
        spark, ("A", 1, "2024-01-02 10:00"), ("A", 2, "2024-01-02 09:00")
    )
    assert to_multiset(backfill_daily(history_df, lake.daily)) == to_multiset(
        make_daily_df(spark, ("A", "2024-01-02", 1))
    )
    assert backfill_daily(history_df, lake.daily).isEmpty()
