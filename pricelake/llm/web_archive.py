"""A content-addressed web archive that deduplicates payloads and stores record heads verbatim.

An archive is a folder with two Parquet tables::

    payloads   sha256, payload            one row for each distinct payload
    heads      head, sha256, is_revisit   one row for each record

Joining on the digest restores the original records byte for byte. Payloads are deduplicated by
content, never by digest alone, and are verified against their digests on read. The heads table is
written last, so its presence marks the archive as complete.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    isnotnull,
    isnull,
    lit,
    md5,
    octet_length,
    raise_error,
    regexp_extract,
    sha1,
    sha2,
    struct,
    substr,
    substring,
    to_json,
    unhex,
    when,
)

from pricelake.errors import TableConflictError
from pricelake.llm.joins import NARROW_ROW_BYTES, broadcast_if_small
from pricelake.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    sha1_hex_to_base32,
    head_length,
    format_header,
    header_field,
    warc_header,
)
from pricelake.operators.copies import count_duplicates, replicate_rows
from pricelake.session import stored
from pricelake.sources.folders import escape_glob

_TABLE_SCHEMAS = {
    "payloads": "sha256 binary, payload binary",
    "heads": "head binary, sha256 binary, is_revisit boolean",
}
_PAGE_ID_PATTERN = r"\A<urn:page:(-?\d+):"


def archive_pages(pages: DataFrame, folder: str, fetched_at: datetime) -> None:
    """Write a new archive with a record for each row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, or empty if ``html`` is null. Among pages with identical
    payloads, the one with the smallest id becomes the response record and the rest become revisit
    records. Null ids sort last, ties are broken by URL, and exact duplicate rows yield at most one
    response. A null URL is written as ``about:blank``. Other columns are ignored, and empty input
    produces an empty archive.
    """
    payload = coalesce("html", lit("")).cast("binary")
    page_metadata = pages.select(
        struct(isnull("page_id").alias("no_id"), "page_id", "url").alias("page"),
        _sha256(payload).alias("sha256"),
        sha1(payload).alias("sha1"),
        octet_length(payload).alias("length"),
    )
    counts = stored(count_duplicates(page_metadata, page_metadata.columns))
    originals = counts.groupBy("sha256").agg(
        F.min("page").alias("first"), F.sum("copies").alias("n")
    )
    originals = stored(originals.filter(col("n") > 1).drop("n"))
    originals = broadcast_if_small(
        originals, 2 * NARROW_ROW_BYTES + octet_length(to_json("first"))
    )
    records = replicate_rows(counts, "copies").join(originals, "sha256", "left")

    is_revisit = isnotnull("first") & (
        (col("page") != col("first")) | (col("copy_no") > 1)
    )
    head = _page_head(is_revisit, fetched_at).cast("binary")
    heads = records.select(head.alias("head"), "sha256", is_revisit.alias("is_revisit"))
    _write_archive(heads, pages.select(payload.alias("payload")), folder)


def archive_records(records: DataFrame, folder: str) -> None:
    """Write each row's WARC ``record``, of any type, to a new archive. Null records are skipped.

    A revisit record without a payload is linked to the payload of the record it references, if
    that record is present in the input.
    """
    record, length = col("record"), col("length")
    split_records = (
        records.filter(record.isNotNull())
        .select(record, head_length(record).alias("length"))
        .select(
            substring(record, 1, length).alias("head"),
            substr(record, length + 1).alias("payload"),
        )
    )
    header = warc_header(col("head"))
    is_empty_revisit = (header_field(header, "WARC-Type") == "revisit") & (
        F.length("payload") == 0
    )
    metadata = stored(
        split_records.select(
            "head",
            _sha256(col("payload")).alias("sha256"),
            header_field(header, "WARC-Record-ID").alias("record_id"),
            when(is_empty_revisit, header_field(header, "WARC-Refers-To")).alias(
                "refers_to"
            ),
        )
    )
    originals = metadata.filter(isnull("refers_to")).groupBy(
        col("record_id").alias("refers_to")
    )
    linked = metadata.join(
        stored(originals.agg(F.min("sha256").alias("seen"))), "refers_to", "left"
    )
    digest = coalesce("seen", "sha256").alias("sha256")
    heads = linked.select("head", digest, isnotnull("seen").alias("is_revisit"))
    _write_archive(heads, split_records.select("payload"), folder)


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archived ``record`` with its ``payload``, resolving revisit references.

    A payload that is missing or doesn't match its digest fails the job. Spark's skew join handling
    splits the partitions of payloads shared by many records.
    """
    heads, payloads = (
        spark.read.schema(_TABLE_SCHEMAS[name]).parquet(escape_glob(f"{folder}/{name}"))
        for name in ("heads", "payloads")
    )
    payload = col("payload")
    checked_payloads = payloads.withColumn(
        "is_intact", _sha256(payload) == col("sha256")
    )
    error_msg = concat(
        lit(f"{folder} lacks an intact payload for sha256 "), F.hex("sha256")
    )
    record = when(col("is_revisit"), col("head")).otherwise(concat("head", payload))

    def validate(value: Column) -> Column:
        return when(col("is_intact"), value).otherwise(raise_error(error_msg))

    joined = heads.join(checked_payloads, "sha256", "left")
    return joined.select(
        validate(record).alias("record"), validate(payload).alias("payload")
    )


def describe_records(restored_records: DataFrame) -> DataFrame:
    """Summarise the output of `restore_records` using each record's header and resolved payload.

    ``page_id`` and ``refers_to`` are parsed from the record ids generated by `archive_pages`.
    """
    header = col("header")

    def extract_page_id(field: str) -> Column:
        return regexp_extract(
            header_field(header, field), _PAGE_ID_PATTERN, 1
        ).try_cast("long")

    metadata = restored_records.select(
        warc_header(col("record")).alias("header"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("sha1"),
    )
    return metadata.select(
        extract_page_id("WARC-Record-ID").alias("page_id"),
        "payload_bytes",
        sha1_hex_to_base32(col("sha1")).alias("payload_digest"),
        header_field(header, "WARC-Type").alias("record_type"),
        extract_page_id("WARC-Refers-To").alias("refers_to"),
        header_field(header, "WARC-Target-URI").alias("url"),
    )


def _sha256(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _write_archive(heads: DataFrame, payloads: DataFrame, folder: str) -> None:
    deduplicated = payloads.distinct().select(
        _sha256(col("payload")).alias("sha256"), "payload"
    )
    digest_counts = stored(deduplicated, f"{folder}/payloads").groupBy("sha256").count()
    if not digest_counts.filter(col("count") > 1).isEmpty():
        raise TableConflictError(
            f"different payloads in {folder} have the same SHA-256"
        )
    stored(heads, f"{folder}/heads")


def _record_id(page: Column, copy_no: Column) -> Column:
    id_hash = md5(
        to_json(struct(page.alias("page"), "sha256", copy_no.alias("copy_no")))
    )
    return format_string("<urn:page:%s:%s>", page["page_id"], id_hash)


def _page_head(is_revisit: Column, fetched_at: datetime) -> Column:
    length = col("length")
    http = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": length},
    )
    warc = format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id(col("page"), col("copy_no")),
            "WARC-Date": f"{fetched_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": coalesce("page.url", lit("about:blank")),
            "WARC-Payload-Digest": concat(
                lit("sha1:"), sha1_hex_to_base32(col("sha1"))
            ),
            "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
            "WARC-Refers-To": when(is_revisit, _record_id(col("first"), lit(1))),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": octet_length(http)
            + when(is_revisit, 0).otherwise(length),
        },
    )
    return concat(warc, http)
