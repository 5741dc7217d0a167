"""Check that publishing memory usage does not grow with record count, using synthetic ticks."""

from pricelake.sources.records import FolderStream, publish_ticks
from tests.scans import task_metrics
from tests.support import to_multiset, make_history_df


def test_records_are_routed_to_shards_without_sorting(spark, tmp_path):
    ticks_df = make_history_df(
        spark, *((f"S{n % 100}", n, "2024-01-01") for n in range(1000))
    )
    stream = FolderStream(str(tmp_path / "stream"))
    with task_metrics(spark, tmp_path) as tasks:
        report = publish_ticks(ticks_df, stream)
    assert report == {"FailedRecordCount": 0, "SuccessRecordCount": 1000}
    key_shard_counts = to_multiset(stream.read(spark), "key", "shard")
    assert list(key_shard_counts.values()) == [10] * 100
    assert {shard for _, shard in key_shard_counts} == set(range(stream.shards))
    assert max(task["Peak Execution Memory"] for task in tasks) == 0
