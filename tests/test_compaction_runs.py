"""Test that compaction never sorts an entire large file in one task, using synthetic ticks."""

from pyspark.sql import functions as F

from pricelake.plans import maintenance
from tests.scans import task_metrics
from tests.support import to_multiset, make_history_df


def test_compaction_builds_large_files_from_sorted_runs(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(maintenance, "ROWS_PER_RUN", 100, raising=False)
    rows = (
        (f"S{n % 7}", n, f"2024-01-01 {n // 60:02}:{n % 60:02}") for n in range(1200)
    )
    ticks_df = make_history_df(spark, *rows)
    history = lake.history.import_rows(ticks_df.repartition(12))
    total_bytes = history.root.usage(*history.version().folders).size
    with task_metrics(spark, tmp_path) as tasks:
        assert maintenance.compact(history, total_bytes // 2 + 1) == [("2024", 12, 2)]

    assert to_multiset(history.read()) == to_multiset(ticks_df)
    grouped_by_file = history.read().groupBy("_metadata.file_path")
    time_ranges_df = grouped_by_file.agg(
        F.min("produced_at"), F.max("produced_at")
    ).drop("file_path")
    earlier_range, later_range = sorted(to_multiset(time_ranges_df))
    assert earlier_range[1] < later_range[0]
    sort_tasks = [task for task in tasks if task["Peak Execution Memory"]]
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in sort_tasks)
        < 200
    )
