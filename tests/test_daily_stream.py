"""Test that the daily stream avoids driver-side handling of small files, using synthetic data."""

import gzip
from unittest import mock

from pyspark.sql import DataFrameReader

from pricelake.plans.daily_load import BY_FILE_NAME
from pricelake.session import driver_side_listing
from pricelake.streaming import loads
from tests.support import to_multiset, write_file

HEADER = "company,date,close_price\n"


def test_only_large_or_compressed_files_are_read_by_path(
    spark, lake, tmp_path, schedule, monkeypatch
):
    monkeypatch.setattr(loads, "SMALL_FILE_BYTES", 100, raising=False)
    input_dir, reports = tmp_path / "in", []
    write_file(input_dir / "1.csv", f"{HEADER}A,2024-01-02,1")
    write_file(input_dir / "2.csv", HEADER + "A,2024-01-02,2\n" * 9 + "B,2024-01-02,2")
    compressed_csv = gzip.compress(f"{HEADER}B,2024-01-02,3\nC,2024-01-02,3".encode())
    (input_dir / "3.csv.gz").write_bytes(compressed_csv)
    write_file(input_dir / "4.csv", f"{HEADER}C,2024-01-02,4\nD,2024-01-02,4")

    options = {"order": BY_FILE_NAME, "on_report": reports.append}
    read_text = DataFrameReader.text
    text_patch = mock.patch.object(
        DataFrameReader, "text", autospec=True, side_effect=read_text
    )
    with text_patch as text_spy, driver_side_listing(spark, str(input_dir)):
        loads.stream_daily_files(
            str(input_dir), lake.daily, schedule, **options
        ).awaitTermination()

    stored_rows = to_multiset(lake.daily.read(), "company", "close_price")
    assert stored_rows == {("A", 1): 1, ("B", 2): 1, ("C", 3): 1, ("D", 4): 1}
    assert [report.ingested for report in reports] == [15]
    files_read_by_path = {
        path.rpartition("/")[2]
        for call in text_spy.call_args_list
        for path in call.args[1]
    }
    assert files_read_by_path == {"2.csv", "3.csv.gz"}
