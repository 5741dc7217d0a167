"""Simulate executor loss by dropping shuffle output and cached blocks while jobs run."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event
from types import SimpleNamespace

_POLL_SECONDS = 0.02


@contextmanager
def losing_executor_state(spark, every=5):
    """Drop executor state once per ``every`` jobs, counting lost shuffles in ``shuffles``.

    At most one failure is injected per job, since Spark aborts a stage that fails repeatedly.
    """
    sc = spark.sparkContext
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    block_manager = sc._jsc.sc().env().blockManager()
    loss_stats = SimpleNamespace(shuffles=0)
    stop_event = Event()

    def inject_failures():
        next_failure_job_id = 0
        while not stop_event.wait(_POLL_SECONDS):
            job_id = max(sc.statusTracker().getActiveJobsIds(), default=-1)
            if job_id >= next_failure_job_id:
                next_failure_job_id = job_id + every
                statuses = map_output_tracker.shuffleStatuses().valuesIterator()
                while statuses.hasNext():
                    loss_stats.shuffles += statuses.next().numAvailableMapOutputs() > 0
                map_output_tracker.removeOutputsOnExecutor(block_manager.executorId())
                for rdd_id in sc._jsc.getPersistentRDDs():
                    block_manager.removeRdd(rdd_id)

    map_output_tracker.removeOutputsOnExecutor(block_manager.executorId())
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield loss_stats
        finally:
            stop_event.set()
            future.result()
