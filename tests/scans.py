"""Collect scan and task metrics for a block of code from the Spark event log."""

import json
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4


@contextmanager
def _read_event_log(spark, log_folder: Path):
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = f"events-{uuid4().hex}"
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    events = []
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    events.extend(map(json.loads, (log_folder / log_name).read_text().split("\n")[:-1]))


@contextmanager
def task_metrics(spark, log_folder: Path):
    """Yield a list that is populated with every task's metrics on exit."""
    metrics = []
    with _read_event_log(spark, log_folder) as events:
        yield metrics
    metrics.extend(event["Task Metrics"] for event in events if "Task Metrics" in event)


@contextmanager
def rows_read(spark, log_folder: Path, below: str = ""):
    """Count the rows read by Parquet scans of paths containing ``below``.

    Yields an object whose ``count`` is set on exit.
    """
    result = SimpleNamespace(count=None)
    with _read_event_log(spark, log_folder) as events:
        yield result

    plans = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    accumulator_ids = {
        acc_id for plan in plans for acc_id in _iter_scan_metrics(plan, below)
    }
    tasks = [
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]
    updates = [update for task in tasks for update in task["Accumulables"]]
    result.count = sum(
        int(update["Update"]) for update in updates if update["ID"] in accumulator_ids
    )


def _iter_scan_metrics(node, below):
    if (
        node["nodeName"].startswith("Scan parquet")
        and below in node["metadata"]["Location"]
    ):
        row_metrics = [
            metric
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        ]
        yield row_metrics[0]["accumulatorId"]
    for child in node["children"]:
        yield from _iter_scan_metrics(child, below)
