"""Test that loads and reports stay correct when shuffle output and caches are repeatedly lost."""

import time

import pytest

from pricelake.queries import daily_loads, live, tick_loads, upkeep
from tests.losses import losing_executor_state
from tests.stated_results import EXPECTED_RESULT_SQL
from tests.support import assert_same_rows, run_sql

JOBS = [
    daily_loads.load_daily_prices,
    tick_loads.load_ticks_from_queue,
    live.stream_latest_prices,
    upkeep.compact_tick_history,
]


def test_executor_state_loss_reruns_completed_tasks(spark):
    run_count = spark.sparkContext.accumulator(0)
    shuffled_rdd = (
        spark.sparkContext.range(1, numSlices=1)
        .keyBy(lambda _: run_count.add(1))
        .groupByKey()
    )
    with losing_executor_state(spark, every=1):
        shuffled_rdd.count()
        spark.sparkContext.range(1, numSlices=1).foreach(lambda _: time.sleep(1))
        shuffled_rdd.count()
    assert run_count.value > 1


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_executor_state_loss_does_not_drop_or_duplicate_rows(spark, datasets, job):
    with losing_executor_state(spark, every=2) as lost_state:
        rows = job(spark, datasets["given"]).collect()
    assert lost_state.shuffles
    assert_same_rows(rows, run_sql(datasets["given"], EXPECTED_RESULT_SQL[job])[1])
