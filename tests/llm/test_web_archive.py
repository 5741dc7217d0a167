"""Tests for byte-exact WARC archive round trips. Constructed pages and records are synthetic."""

import gzip
from base64 import b32encode
from collections import Counter
from datetime import datetime, timezone
from hashlib import sha1

import pytest
from pyspark.sql.functions import lit, substring

from pricelake.errors import TableConflictError
from pricelake.llm import queries, warc_files, web_archive
from pricelake.llm.warc_files import read_warc_files, write_warc_files
from pricelake.llm.web_archive import (
    archive_pages,
    archive_records,
    describe_records,
    restore_records,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    fetch_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, to_multiset

PAGES_SCHEMA = "page_id bigint, url string, html string"
FETCHED_AT = datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)


def digest(html):
    return b32encode(sha1((html or "").encode()).digest()).decode()


def make_warc_record(record_type, record_id, block, *headers):
    lines = [
        "WARC/1.0",
        f"warc-type:  {record_type}",
        f"WARC-Record-ID: <urn:test:{record_id}>",
        *headers,
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block
    )


def test_archived_corpus_pages_match_reference_sql_and_digests(spark, corpus_dir):
    columns, expected = run_corpus_sql(corpus_dir, queries.RESPONSES_AND_REVISITS_SQL)
    metadata_df = queries.archived_pages(spark, corpus_dir)
    assert_same_rows(metadata_df.select(columns).collect(), expected)
    pages = fetch_rows(corpus_dir, "SELECT page_id, html FROM pages")
    assert to_multiset(metadata_df, "page_id", "payload_digest") == {
        (n, digest(html)): 1 for n, html in pages
    }


def test_payloads_are_deduplicated_and_round_trip_through_warc_files(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
    rows = [
        (n + 10, f"http://example.com/{n}", html)
        for n, html in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(-3, "http://a\r\nWARC-Type: x", warc_like_html)] * 2 + [
        (None, None, warc_like_html),
        (5, "", warc_like_html),
    ]
    first_archive, second_archive, warc_dir = (
        str(tmp_path / name) for name in ("first [1]", "second", "files")
    )
    archive_pages(
        add_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)),
        first_archive,
        FETCHED_AT,
    )
    restored_df = restore_records(spark, first_archive)

    metadata_df = describe_records(restored_df)
    assert to_multiset(metadata_df, "page_id", "payload_digest") == Counter(
        (n, digest(h)) for n, _, h in rows
    )
    revisits = to_multiset(
        metadata_df.filter("record_type = 'revisit'"), "page_id", "refers_to"
    )
    assert revisits == {(11, 10): 1, (-3, -3): 1, (None, -3): 1, (5, -3): 1}

    write_warc_files(restored_df, warc_dir)
    archive_records(read_warc_files(spark, warc_dir), second_archive)
    assert to_multiset(restore_records(spark, second_archive)) == to_multiset(
        restored_df
    )
    assert spark.read.parquet(f"{second_archive}/payloads").count() == len(
        EDGE_CASE_TEXTS
    )


def test_external_records_of_any_type_round_trip_exactly(spark, tmp_path):
    content_type = "Content-Type: application/HTTP; msgtype=response"
    image = bytes(range(256)) * 3
    records = [
        make_warc_record("warcinfo", 1, b"software: test\r\n"),
        make_warc_record(
            "response", 2, b"HTTP/1.1 200 \xff\r\n\r\n" + image, content_type
        ),
        make_warc_record("resource", 3, image),
        make_warc_record(
            "revisit",
            4,
            b"HTTP/1.1 200 OK\r\n\r\n",
            content_type,
            "WARC-Refers-To: <urn:test:2>",
        ),
        make_warc_record("revisit", 5, b"", "WARC-Refers-To: <urn:test:elsewhere>"),
        make_warc_record("response", 6, b"HTTP/1.1 cut off", content_type),
    ]
    (tmp_path / "in").mkdir()
    gzip_members = b"".join(
        gzip.compress(record + b"\r\n\r\n") for record in records[:3]
    )
    (tmp_path / "in" / "a.warc.gz").write_bytes(gzip_members)
    (tmp_path / "in" / "b.warc").write_bytes(b"\r\n\r\n".join(records[3:]))

    archive_records(
        read_warc_files(spark, str(tmp_path / "in")), str(tmp_path / "archive")
    )
    payloads = [b"software: test\r\n", image, image, image, b"", b""]
    assert to_multiset(restore_records(spark, str(tmp_path / "archive"))) == Counter(
        zip(records, payloads)
    )
    assert spark.read.parquet(str(tmp_path / "archive" / "payloads")).count() == 3

    (tmp_path / "cut.warc").write_bytes(records[2][:-1])
    with pytest.raises(Exception, match="ends in the middle"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


def test_streams_records_from_file_exceeding_binary_file_max_length(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", 1000)
    records = [make_warc_record("resource", n, bytes([n]) * 500) for n in range(20)]
    (tmp_path / "large.warc").write_bytes(b"\r\n\r\n".join(records))
    records_df = read_warc_files(session, str(tmp_path))
    assert to_multiset(records_df, "record_no", "record") == Counter(
        enumerate(records, 1)
    )


@pytest.mark.parametrize("streamed", [True, False], ids=["streamed", "read by Spark"])
def test_streamed_and_spark_reads_return_same_records(
    spark, tmp_path, monkeypatch, streamed
):
    monkeypatch.setattr(warc_files, "can_open_store", lambda uri: streamed)
    record = make_warc_record("resource", 1, b"\xff\r\n")
    files = {
        "a b%20#?[é].warc": record,
        "plain.warc.gz": record,
        "packed.warc": gzip.compress(record),
    }
    for name, content in (files | {"empty.warc": b""}).items():
        (tmp_path / name).write_bytes(content)
    actual = to_multiset(read_warc_files(spark, f"{tmp_path}/*.warc*"))
    assert actual == {(f"file:{tmp_path}/{name}", 1, record): 1 for name in files}


@pytest.mark.parametrize("ending", [b"", b"\xff" * 12], ids=["cut off", "overwritten"])
def test_corrupt_gzip_error_includes_file_name(spark, tmp_path, ending):
    # Simulate corruption by truncating or overwriting the end of the file.
    corrupt_data = (
        gzip.compress(make_warc_record("resource", 1, bytes(range(256))))[:-12] + ending
    )
    (tmp_path / "damaged.warc.gz").write_bytes(corrupt_data)
    with pytest.raises(Exception, match="damaged.warc.gz"):
        read_warc_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("damage", ["changed", "missing"])
def test_restore_fails_on_corrupt_or_missing_payload(spark, tmp_path, damage):
    archive_pages(
        spark.createDataFrame([(1, "u", "a")], PAGES_SCHEMA),
        str(tmp_path / "good"),
        FETCHED_AT,
    )
    headers, payloads = (
        spark.read.parquet(str(tmp_path / "good" / n)) for n in ("heads", "payloads")
    )
    payloads = payloads.withColumn("payload", lit(b"b")).limit(int(damage == "changed"))
    headers.write.parquet(str(tmp_path / "bad" / "heads"))
    payloads.write.parquet(str(tmp_path / "bad" / "payloads"))
    with pytest.raises(Exception, match="lacks an intact payload"):
        restore_records(spark, str(tmp_path / "bad")).select("record").collect()


def test_payload_hash_collision_raises_conflict_error(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        web_archive, "_sha256", lambda payload: substring(payload, 1, 1)
    )
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "v", "ac")], PAGES_SCHEMA)
    with pytest.raises(TableConflictError):
        archive_pages(pages, str(tmp_path / "archive"), FETCHED_AT)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "archive"), FETCHED_AT
    )
    assert restore_records(spark, str(tmp_path / "archive")).isEmpty()
