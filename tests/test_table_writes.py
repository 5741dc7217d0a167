"""Test that memory usage of table writes does not grow with row count, using synthetic ticks."""

from tests.scans import task_metrics
from tests.support import to_multiset, make_history_df


def make_multi_year_history(spark, num_years):
    return make_history_df(
        spark, *(("A", n, f"{2000 + n % num_years}-01-01") for n in range(200))
    )


def test_partitioned_write_does_not_sort(spark, lake, tmp_path):
    ticks = make_multi_year_history(spark, 3)
    with task_metrics(spark, tmp_path) as tasks:
        lake.history.append(ticks)
        staged = lake.history.stage(ticks)
    assert (
        to_multiset(lake.history.read())
        == to_multiset(lake.history.read(staged.folders))
        == to_multiset(ticks)
    )
    assert max(task["Peak Execution Memory"] for task in tasks) == 0


def test_task_can_write_more_partitions_than_max_open_writers(spark, lake):
    ticks = make_multi_year_history(spark, 20).coalesce(1)
    assert to_multiset(lake.history.import_rows(ticks).read()) == to_multiset(ticks)
