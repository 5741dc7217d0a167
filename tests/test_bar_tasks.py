"""Test that bar aggregation scales by adding tasks of bounded size, using synthetic ticks."""

from pricelake.analytics import ticks
from tests.scans import task_metrics
from tests.support import make_history_df


def test_single_symbol_bars_have_bounded_shuffle_reads_per_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ticks, "TICKS_PER_TASK", 100, raising=False)
    rows = (
        ("A", n, f"{1900 + n // 10}-01-01 0{n % 10 // 5}:0{n % 5}") for n in range(2000)
    )
    with task_metrics(spark, tmp_path) as tasks:
        bars = ticks.tick_bars(make_history_df(spark, *rows)).collect()
    daily_bars = sorted(bar[3:] for bar in bars if bar.bar_size == "day")
    assert daily_bars == [(n, n + 9, n, n + 9, 10) for n in range(0, 2000, 10)]
    assert len(bars) == 2000 + 400 + 200
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks) < 300
    )
