"""Parse CSV text whose columns differ from file to file.

Spark's CSV reader applies one header to every file in a scan, and would silently swap the columns
of a file that orders them differently. These expressions let each file use its own header.

A quoted field may span lines only if its closing quote ends the field. Any other unclosed quote is
treated as literal text, so subsequent rows are not merged into the field.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

_FIELD_END_PATTERN = r"(?![^,\r\n])"
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = rf'"({_QUOTED_CONTENT_PATTERN})"'
_FIELD_PATTERN = rf'(?:"(?:[^"\r\n]++|"")*+"|"{_QUOTED_CONTENT_PATTERN}"{_FIELD_END_PATTERN})?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_csv_records(text: Column) -> Column:
    """Split text on CR, LF or CRLF outside quotes, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def has_unescaped_quote(line: Column) -> Column:
    """Check whether a line has an unescaped (undoubled) quote, which a quoted field cannot span."""
    return line.contains('"') & line.rlike(rf'\A{_QUOTED_CONTENT_PATTERN}"')


def may_open_field(line: Column) -> Column:
    """Check whether a line's last unescaped quote is at the start of a field."""
    return line.contains('"') & line.rlike(
        rf'(?<![^,\r\n])"{_QUOTED_CONTENT_PATTERN}\z'
    )


def may_close_field(line: Column) -> Column:
    """Check whether a line's first unescaped quote is at the end of a field."""
    return line.rlike(rf'\A{_QUOTED_CONTENT_PATTERN}"{_FIELD_END_PATTERN}')


def split_csv_fields(record: Column) -> Column:
    """Split a record on commas outside quotes, preserving each field's quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def csv_value(field: Column) -> Column:
    """Unquote a field. Only empty fields become null, so a ticker such as NA is preserved."""
    unquoted = replace(
        regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "$1"), lit('""'), lit('"')
    )
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
