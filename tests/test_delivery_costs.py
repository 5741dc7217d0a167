"""Test that the delivery check joins only loads a pending record could match (synthetic ticks)."""

from pricelake import schemas
from pricelake.streaming.delivery_check import DeliveryCheck
from tests.scans import task_metrics
from tests.support import Inbox, at, to_multiset

RECORDS_SCHEMA = "record_id bigint, key string, value binary, arrived_at timestamp_ntz"


def test_unmatched_loads_are_shuffled_only_on_write(spark, tmp_path, schedule):
    records_inbox = Inbox(spark, tmp_path / "records", RECORDS_SCHEMA)
    history_inbox = Inbox(spark, tmp_path / "history", schemas.HISTORY_SCHEMA)
    check = DeliveryCheck(spark, str(tmp_path / "check"))
    event_time = at("2024-01-01 23:30")
    records_inbox.send(
        [
            (
                1,
                "A",
                f'{{"symbol":"A","price":7,"produced_at":"{event_time}"}}'.encode(),
                event_time,
            )
        ]
    )
    check.start(records_inbox.stream, history_inbox.stream, schedule).awaitTermination()

    loaded_at = at("2024-01-02 00:30")
    num_loaded_rows = 5000
    history_inbox.send(
        [("A", price, event_time, loaded_at, 2024) for price in range(num_loaded_rows)]
    )
    with task_metrics(spark, tmp_path) as tasks:
        check.start(
            records_inbox.stream, history_inbox.stream, schedule
        ).awaitTermination()
    assert to_multiset(check.verdicts.read(), "loaded_at", "delivered") == {
        (loaded_at, True): 1
    }
    num_shuffled_rows = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    assert num_shuffled_rows < 1.1 * num_loaded_rows
