"""Test that history table rewrites never drop or duplicate rows, even when interrupted."""

import pytest
from pyspark.sql.functions import input_file_name, lit

from pricelake.errors import RowCountError
from pricelake.lake import history_table
from pricelake.operators.latest import latest_prices
from pricelake.plans.maintenance import (
    archive_old_ticks,
    compact,
    dedupe_history,
    repair_year_partitions,
)
from tests.support import at, to_multiset, make_history_df, stopped_at_publish

TICKS = [
    ("A", 1, "2022-05-01"),
    ("A", 1, "2022-05-01"),
    ("A", 2, "2024-08-01"),
    (None, 3, "2023-01-01"),
    (None, 3, "2023-01-01", 2024),
]


def test_compaction_merges_files_and_is_idempotent(spark, lake):
    for _ in range(3):
        lake.history.append(
            make_history_df(spark, *TICKS).withColumn("note", lit("kept"))
        )
    rows_before = to_multiset(lake.history.read())
    assert compact(lake.history) == [("2022", 3, 1), ("2023", 3, 1), ("2024", 3, 1)]
    assert to_multiset(lake.history.read()) == rows_before
    version = lake.history.version()
    compact(lake.history)
    assert lake.history.version() == version


def test_compaction_distributes_duplicate_ticks_across_target_size_files(spark, lake):
    lake.history.import_rows(make_history_df(spark, *TICKS[:1] * 1200).repartition(12))
    total_bytes = lake.history.root.usage(*lake.history.version().folders).size
    assert compact(lake.history, target_bytes=total_bytes // 3 + 1) == [("2022", 12, 3)]
    assert max(to_multiset(lake.history.read(), input_file_name()).values()) < 600


@pytest.mark.parametrize("job", ["compact", "repair", "archive"])
def test_partition_rewrite_skips_unaffected_directory(spark, lake, tmp_path, job):
    large_df = make_history_df(
        spark, *((f"S{n}", n, "2024-09-01") for n in range(2000))
    )
    (unaffected_dir,) = lake.history.append(large_df)
    for _ in range(2):
        lake.history.append(make_history_df(spark, *TICKS, ("A", 1, "2024-01-01")))
    dirs_before = lake.history.version().folders_of([2024])
    if job == "compact":
        assert compact(lake.history, lake.history.root.usage(unaffected_dir).size)[
            -1
        ] == ("2024", 3, 2)
    elif job == "repair":
        repair_year_partitions(lake.history)
    else:
        archive_old_ticks(
            lake.history, history_table(spark, str(tmp_path / "old")), at("2024-07-01")
        )
    assert set(dirs_before) & set(lake.history.version().folders) == {unaffected_dir}


def test_unpartitioned_table_skips_empty_appends_and_is_fully_compacted(spark, lake):
    for ticks in (TICKS, [], TICKS):
        lake.snapshot.append(make_history_df(spark, *ticks).drop("p_year"))
    assert compact(lake.snapshot) == [("", 2, 1)]
    assert lake.snapshot.read().count() == 10


def test_compaction_keeps_original_files_on_row_count_mismatch(
    spark, lake, monkeypatch
):
    for _ in range(2):
        lake.history.append(make_history_df(spark, *TICKS))
    version = lake.history.version()
    original_stage = lake.history.stage
    monkeypatch.setattr(lake.history, "stage", lambda df: original_stage(df.limit(1)))
    with pytest.raises(RowCountError):
        compact(lake.history)
    assert lake.history.version() == version


def test_deduplication_accumulates_copy_counts_across_runs(spark, lake):
    for note, loaded_at in (("first", "2025-01-01"), ("second", "2025-01-02")):
        ticks_df = make_history_df(spark, *TICKS[:2], loaded=loaded_at)
        lake.history.append(ticks_df.withColumn("note", lit(note)))
        dedupe_history(lake.history)
    assert to_multiset(lake.history.read(), "copies", "note") == {(4, "first"): 1}


def test_repair_is_retryable_and_preserves_valid_partitions(spark, lake):
    lake.history.append(make_history_df(spark, *TICKS))
    valid_dirs = lake.history.version().folders_of([2022, 2023])
    with stopped_at_publish(lake.history):
        repair_year_partitions(lake.history)
    assert (
        sum(row.moved_out for row in repair_year_partitions(lake.history).collect())
        == 1
    )
    assert (
        sum(row.moved_out for row in repair_year_partitions(lake.history).collect())
        == 0
    )
    assert to_multiset(lake.history.read()) == to_multiset(
        make_history_df(spark, *(tick[:3] for tick in TICKS))
    )
    assert set(valid_dirs) < set(lake.history.version().folders)


@pytest.mark.parametrize("stop", ["archive", "history"])
def test_interrupted_archiving_is_retryable_after_new_loads(
    spark, lake, tmp_path, stop
):
    archive = history_table(spark, str(tmp_path / "archive"))
    cutoff = at("2024-07-01")
    lake.history.append(make_history_df(spark, *TICKS))
    snapshot = to_multiset(latest_prices(lake.history.read()))
    with stopped_at_publish(archive if stop == "archive" else lake.history):
        archive_old_ticks(lake.history, archive, cutoff)
    for _ in range(2):
        lake.history.append(make_history_df(spark, TICKS[0]))
        archive_old_ticks(lake.history, archive, cutoff)
    versions = lake.history.version(), archive.version()
    archive_old_ticks(lake.history, archive, cutoff)

    assert (lake.history.version(), archive.version()) == versions
    assert to_multiset(archive.read()) == to_multiset(
        make_history_df(spark, *TICKS[:1] * 4, TICKS[4])
    )
    assert to_multiset(lake.history.read()) == to_multiset(
        make_history_df(spark, *TICKS[2:4])
    )
    assert to_multiset(latest_prices(lake.history.read())) == snapshot
