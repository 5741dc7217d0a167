"""Check concurrent loads, cleanups, rollbacks and reloads for data loss and duplicate rows.

All test data is synthetic.
"""

from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import duckdb
import pytest

from pricelake import schemas
from pricelake.errors import TableConflictError
from pricelake.lake import PriceLake
from pricelake.plans import quarantine
from pricelake.plans.daily_load import load_daily
from pricelake.plans.maintenance import compact, roll_back_loads
from pricelake.plans.snapshot import refresh_snapshot
from pricelake.plans.tick_load import append_ticks, load_concurrently, load_ticks
from pricelake.sources.folders import Folder
from pricelake.sources.table import LoadId
from tests.support import (
    at,
    to_multiset,
    make_raw_batch,
    make_history_df,
    stopped_at_publish,
)

NOW = at("2025-04-01")


def raw_ticks(spark, *rows):
    return spark.createDataFrame(
        make_raw_batch(1, "2025-01-01", *rows), schemas.RAW_TICKS_SCHEMA
    )


def inject_concurrent_write(table, concurrent_write):
    """Patch ``table`` to run ``concurrent_write`` once, between staging and publishing rows."""
    original_stage = table.stage
    pending_writes = [concurrent_write]

    def stage_then_run_pending(df):
        staged = original_stage(df)
        while pending_writes:
            pending_writes.pop()()
        return staged

    return mock.patch.object(table, "stage", stage_then_run_pending)


def test_only_one_concurrent_writer_creates_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        for name in map(str, range(10)):
            created = list(pool.map(folder.create_text, [name] * 8, "abcdefgh"))
            assert (
                created.count(True) == 1
                and folder.read_text(name) == "abcdefgh"[created.index(True)]
            )
    assert len(list(tmp_path.iterdir())) == 10


@pytest.mark.parametrize("race_at", ["history", "snapshot"])
def test_tick_load_commits_after_concurrent_write_and_keeps_newer_snapshot(
    spark, lake, tmp_path, race_at
):
    def load(target_lake, price, timestamp):
        return load_ticks(
            raw_ticks(spark, ("A", price, timestamp)),
            target_lake.history,
            target_lake.snapshot,
            NOW,
        )

    concurrent_lake = PriceLake.at(spark, str(tmp_path / "lake"))
    with inject_concurrent_write(
        getattr(lake, race_at), lambda: load(concurrent_lake, "2", "2025-01-01")
    ):
        assert load(lake, "1", "2024-01-01").records_appended == 1
    assert to_multiset(lake.history.read(), "price") == {(1,): 1, (2,): 1}
    assert to_multiset(lake.snapshot.read(), "price") == {(2,): 1}


def test_concurrent_loads_with_same_id_commit_once(spark, lake):
    def load():
        return append_ticks(
            raw_ticks(spark, ("A", "1", "2024-01-01")), lake.history, NOW, LoadId("x")
        )

    with inject_concurrent_write(lake.history, load):
        assert load().already_present == 1
    assert lake.history.read().count() == 1


def test_conflicting_daily_load_raises_instead_of_duplicating_key(spark, lake):
    raw_df = spark.createDataFrame(
        make_raw_batch(1, "2025-01-01", ("A", "2024-01-02", "1")),
        schemas.RAW_DAILY_SCHEMA,
    )
    with inject_concurrent_write(lake.daily, lambda: load_daily(raw_df, lake.daily)):
        with pytest.raises(TableConflictError):
            load_daily(raw_df, lake.daily)
    assert (
        load_daily(raw_df, lake.daily).already_present == lake.daily.read().count() == 1
    )


def test_concurrent_loaders_report_each_load_and_keep_views_consistent(spark, tmp_path):
    lake = PriceLake.at(spark, str(tmp_path), "raced.")
    loads = {
        str(n): raw_ticks(spark, *[("A", str(n), f"202{n}-01-01")] * n)
        for n in range(1, 6)
    }
    reports = load_concurrently(loads, lake.history, lake.snapshot, max_loaders=3)
    assert [report.records_appended for report in reports.values()] == [1, 2, 3, 4, 5]
    assert to_multiset(spark.table(lake.history.view), "price") == {
        (n,): n for n in range(1, 6)
    }
    assert to_multiset(spark.table(lake.snapshot.view), "price") == {(5,): 1}


@pytest.mark.parametrize("stop", ["history", "snapshot"])
def test_interrupted_rollback_can_be_retried(spark, lake, stop):
    def roll_back():
        return roll_back_loads(
            lake.history, lake.snapshot, at("2025-01-02"), at("2025-01-03"), NOW
        )

    loads = {"01": [("A", 1)], "02": [("A", 9), ("B", 9)], "03": [("C", 3)]}
    for load_day, prices in loads.items():
        rows = [(*price, "2024-01-01") for price in prices]
        lake.history.append(make_history_df(spark, *rows, loaded=f"2025-01-{load_day}"))
    refresh_snapshot(lake.history, lake.snapshot, NOW)
    with stopped_at_publish(getattr(lake, stop)):
        roll_back()
    roll_back()
    assert roll_back().isEmpty()
    for table in (lake.history, lake.snapshot):
        assert to_multiset(table.read(), "symbol", "price") == {
            ("A", 1): 1,
            ("C", 3): 1,
        }


def test_interrupted_tick_reload_is_idempotent_after_new_rejections(
    spark, lake, tmp_path
):
    def quarantine_rows(*rows):
        quarantine.load_ticks_with_quarantine(
            raw_ticks(spark, *rows), lake.history, quarantine_table, NOW
        )

    def reload(*formats):
        return quarantine.reload_ticks(
            quarantine_table, lake.history, lake.snapshot, NOW, formats
        )

    quarantine_table = quarantine.tick_quarantine_table(spark, str(tmp_path / "held"))
    quarantine_rows(
        ("A", "1", "01/02/2024"), ("A", "2", "20240103"), ("A", "x", "20240103")
    )
    with stopped_at_publish(quarantine_table):
        reload("MM/dd/yyyy")
    quarantine_rows(("A", "1", "01/02/2024"))
    assert to_multiset(reload("MM/dd/yyyy", "yyyyMMdd"), "price") == {(1,): 1, (2,): 1}
    assert reload("MM/dd/yyyy", "yyyyMMdd").isEmpty()
    assert to_multiset(lake.history.read(), "price") == {(1,): 2, (2,): 1}
    assert to_multiset(lake.snapshot.read(), "price") == {(2,): 1}
    assert to_multiset(quarantine_table.read(), "price", "reason") == {
        ("x", "bad_price"): 1
    }


def test_interrupted_daily_reload_inserts_only_new_keys_once(spark, lake, tmp_path):
    rows = [
        ("A", "2024-01-02", "1"),
        ("A", "20240102", "2"),
        ("A", "20240103", "3"),
        ("A", "?", "4"),
    ]
    raw_df = spark.createDataFrame(
        make_raw_batch(1, "2025-01-01", *rows), schemas.RAW_DAILY_SCHEMA
    )
    quarantine_table = quarantine.daily_quarantine_table(spark, str(tmp_path / "held"))
    quarantine.load_daily_with_quarantine(raw_df, lake.daily, quarantine_table)
    with stopped_at_publish(quarantine_table):
        quarantine.reload_closes(quarantine_table, lake.daily, ["yyyyMMdd"])
    assert quarantine.reload_closes(
        quarantine_table, lake.daily, ["yyyyMMdd"]
    ).isEmpty()
    assert to_multiset(lake.daily.read(), "close_price") == {(1,): 1, (3,): 1}
    assert to_multiset(quarantine_table.read(), "price_date", "reason") == {
        ("?", "bad_time"): 1
    }
