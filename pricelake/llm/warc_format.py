"""Column expressions for building and parsing WARC 1.1 records (ISO 28500).

A record consists of a *head* followed by a *payload*. The head contains the WARC header and, for
HTTP messages, the HTTP header, each including its terminating blank line. The two CRLFs that
separate records in a file are not part of a record.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    conv,
    get,
    least,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    replace,
    substring,
    substring_index,
    translate,
    when,
)

BLANK_LINE = "\r\n\r\n"

# The standard WARC revisit profile for a duplicate payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Spark's conv() emits base32hex digits, which are translated to the RFC 4648 base32 alphabet.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_hex_to_base32(hex_digest: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to upper-case base32 in 40-bit chunks."""
    chunks = (
        conv(substring(hex_digest, start, 10), 16, 32) for start in range(1, 40, 10)
    )
    return translate(
        concat(*(lpad(chunk, 8, "0") for chunk in chunks)),
        _BASE32HEX_ALPHABET,
        _BASE32_ALPHABET,
    )


def format_header(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Format a header with its terminating blank line, omitting null fields.

    CR and LF in values are percent-encoded to prevent header injection.
    """

    def format_field(name: str, value: Column | str) -> Column:
        text = replace(lit(value).cast("string"), lit("\r"), lit("%0D"))
        return concat(lit(f"{name}: "), replace(text, lit("\n"), lit("%0A")))

    lines = concat_ws(
        "\r\n", lit(first_line), *(format_field(*field) for field in fields.items())
    )
    return concat(lines, lit(BLANK_LINE))


def warc_header(record: Column) -> Column:
    """Extract the WARC header from a record or head as a string."""
    return make_valid_utf8(substring_index(record.cast("string"), BLANK_LINE, 1))


def header_field(header: Column, name: str) -> Column:
    """Return the first value of header field ``name`` (case-insensitive), or null if absent."""
    return get(
        regexp_extract_all(header, lit(rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)"), 1), 0
    )


def head_length(record: Column) -> Column:
    """Return the length of a record's head in bytes, which is the offset of its payload."""
    content_type = lower(header_field(warc_header(record), "Content-Type"))
    text = record.cast("string")
    head = when(
        content_type.startswith("application/http"),
        substring_index(text, BLANK_LINE, 2),
    ).otherwise(substring_index(text, BLANK_LINE, 1))
    return least(octet_length(head) + len(BLANK_LINE), octet_length(record))
