"""End-to-end CLI tests, from an empty lake to a report, using synthetic files."""

import io
import json
import re
from pathlib import Path

import pytest

from pricelake import schemas
from pricelake.cli import main
from pricelake.queries.catalog import QUERIES
from pricelake.sources.table import read_table
from tests.support import (
    Inbox,
    at,
    to_multiset,
    make_raw_batch,
    make_history_df,
    write_file,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*args, exit_code=0):
        """Run a CLI command and return its output, expanding @name to a path under tmp_path."""
        assert main([arg.replace("@", f"{tmp_path}/") for arg in args]) == exit_code
        output = capsys.readouterr().out
        return json.loads(output) if output.startswith(("{", "[")) else output

    return run_command


def test_tick_pipeline_from_publish_to_sql(spark, lake, run, tmp_path):
    lake_args = ("--lake", "@lake")
    ticks_df = make_history_df(
        spark, ("A", 1, "2023-01-01", 2022), ("A", 2, "2024-01-01")
    )
    ticks_df.write.partitionBy("p_year").parquet(str(tmp_path / "old"))
    run("init", "--history", "@old", *lake_args)
    assert run("publish", "@old", "@stream")["SuccessRecordCount"] == 2
    run(
        "deliver",
        "@stream",
        "@staging",
        "--set-aside",
        "@aside",
        "--checkpoint",
        "@delivered",
    )
    run("watch-ticks", "@staging", "--checkpoint", "@watched", *lake_args)
    run("export-ticks", "@export", *lake_args)
    assert (
        run("load-ticks", "@export", "--load-id", "x", *lake_args)["records_appended"]
        == 4
    )

    assert [year["moved_out"] for year in run("repair", *lake_args)] == [1, 0, 0]
    assert [year["files_after"] for year in run("compact", *lake_args)["history"]] == [
        1,
        1,
    ]
    run("dedupe", *lake_args)
    run("archive", "@archive", "--before", "2024-06-01", *lake_args)
    assert to_multiset(lake.history.read(), "price", "copies") == {(2, 4): 1}
    unused = run("unused", *lake_args)
    assert unused["stream_prices_history"] and run("retire", *lake_args) == unused
    assert run("retire", "--table", "latest_prices", *lake_args) == {
        "latest_prices": []
    }

    assert "2024-01-01" in run("sql", "SELECT * FROM latest_prices", *lake_args)
    run("register", "--database", "cli_market", *lake_args)
    assert to_multiset(spark.table("cli_market.latest_prices"), "price") == {(2,): 1}
    run("query", "tick_bars", "@lake", "--output", "@bars")
    assert spark.read.parquet(str(tmp_path / "bars")).count() == 3
    assert run("backfill", *lake_args) == {"records_appended": 1}


def test_streaming_jobs_consume_published_records(spark, lake, run, tmp_path):
    def run_and_read_output(*command, table="", options=()):
        name = "-".join(command)
        run(
            *command,
            "@stream",
            f"@{name}",
            "--checkpoint",
            f"@progress/{name}",
            *options,
        )
        return read_table(spark, str(tmp_path / name / table))

    lake_args = ("--lake", "@lake")
    ticks_df = make_history_df(
        spark, ("A", 100, "2024-01-02 10:00"), ("A", 200, "2024-01-02 10:01")
    )
    ticks_df.coalesce(1).write.parquet(str(tmp_path / "ticks"))
    closes = make_raw_batch(1, "2024-01-01", ("A", "2024-01-01", "100"))
    spark.createDataFrame(closes, schemas.RAW_DAILY_SCHEMA).write.parquet(
        str(tmp_path / "closes")
    )
    run("correct", "@closes", *lake_args)
    run("publish", "@ticks", "@stream")
    assert '"price":100' in run("peek", "@stream")
    assert run("replay", "@stream", *lake_args) == {"records_appended": 2}

    assert to_multiset(
        run_and_read_output("summarise", "bars"), "open_price", "close_price"
    ) == {(100, 200): 1}
    assert to_multiset(
        run_and_read_output("band-alerts", options=lake_args), "price"
    ) == {(200,): 1}
    assert to_multiset(run_and_read_output("jump-alerts"), "previous_price") == {
        (100,): 1
    }
    verdicts_df = run_and_read_output(
        "check-delivery", table="verdicts", options=lake_args
    )
    assert to_multiset(verdicts_df, "delivered") == {(True,): 2}
    assert "above" in run("show", "@band-alerts")


def test_daily_ingestion_by_path_file_stream_and_notification(
    run, tmp_path, monkeypatch
):
    lake_args = ("--lake", "@lake")
    for company in "AB":
        write_file(
            tmp_path / "in" / f"{company}.csv",
            f"company,date,close_price\n{company},2024-01-02,1",
        )
    assert run("load-daily", "@in/A.csv", *lake_args)["status"] == "success"
    run("watch-daily", "@in", "--checkpoint", "@watched", *lake_args)
    assert run("export-daily", "@exports", *lake_args)["rows"] == 2

    monkeypatch.setattr("sys.stdin", io.StringIO('{"Event": "unknown"}'))
    report = run(
        "handle", "daily-notification", "--prefix", "file://@", *lake_args, exit_code=1
    )
    assert report["status"] == "failed"
    run("sql", "SELECT * FROM latest_prices", *lake_args, exit_code=1)


def test_loads_custom_date_formats_and_extra_fields_into_history(
    spark, lake, run, tmp_path, monkeypatch
):
    lake_args = ("--lake", "@lake")
    format_args = ("--date-format", "MM/dd/yyyy")
    run("init", *lake_args)
    write_file(
        tmp_path / "in" / "a.json",
        '{"price": 1, "produced_at": "01/02/2024", "lot": 5}',
    )
    write_file(
        tmp_path / "in" / "b.json",
        '{"price": 2, "produced_at": "2024-01-02", "lot": 6}',
    )
    assert (
        run("load-ticks", "@in/a.json", *format_args, *lake_args)["records_appended"]
        == 1
    )

    body = json.dumps(
        {"Records": [{"s3": {"bucket": {"name": "in"}, "object": {"key": "a.json"}}}]}
    )
    monkeypatch.setattr("sys.stdin", io.StringIO(body))
    storage_args = ("--prefix", "file://@", *lake_args)
    run(
        "handle",
        "tick-notification",
        "--layout",
        "extra-fields",
        *format_args,
        *storage_args,
    )
    envelope_inbox = Inbox(spark, tmp_path / "queue", schemas.ENVELOPES_SCHEMA)
    envelope_inbox.send(
        [(1, at("2025-01-01"), [("m", body.replace("a.json", "b.json"))] * 2)]
    )
    run(
        "consume-queue",
        "@queue",
        "@consumer",
        "--checkpoint",
        "@consumed",
        *storage_args,
    )

    raw_inbox = Inbox(spark, tmp_path / "raw", schemas.RAW_TICKS_SCHEMA)
    raw_inbox.send(
        make_raw_batch(1, "2025-01-01", ("A", "3", "01/02/2024"), ("A", "4", "?"))
    )
    run("load-raw", "ticks", "@raw", "--quarantine", "@held", *lake_args)
    report = run("reload", "ticks", "--quarantine", "@held", *format_args, *lake_args)
    assert report == {"records_appended": 1, "still_quarantined": 1}
    stored_rows = to_multiset(lake.history.read(), "price", "extra_fields.lot")
    assert stored_rows == {(1, None): 1, (1, "5"): 1, (2, "6"): 1, (3, None): 1}

    period_args = ("--since", "2025-01-01", "--until", "9999-01-01")
    assert run("roll-back", *period_args, *lake_args) == {"removed_rows": 4}


def test_cli_and_docs_list_every_query(run):
    assert [line.split()[0] for line in run("queries").splitlines()] == list(QUERIES)
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == sorted(
        QUERIES
    )
