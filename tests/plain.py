"""Unoptimized reference implementations of the parsing rules, using the standard library."""

import csv
import io
import json
import re
from datetime import datetime
from decimal import Decimal


def _reject_json_constant(constant):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(
    parse_int=str, parse_float=str, parse_constant=_reject_json_constant
)
_JSON_WHITESPACE = " \t\r\n"
_TIMESTAMP_PATTERN = (
    r" *(\d{4})-(\d\d?)-(\d\d?)"
    r"(?:[ T](\d\d):(\d\d):(\d\d)(?:\.(\d+))?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)? *"
)


def price(text):
    if not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "", re.ASCII
    ):
        return None
    mantissa, _, exponent = text.strip().lower().partition("e")
    number = Decimal(f"{mantissa}e{max(-9999, min(int(exponent or 0), 9999))}")
    return int(number) if -(2**63) - 1 < number < 2**63 else None


def time(text):
    match = re.fullmatch(_TIMESTAMP_PATTERN, text or "", re.ASCII)
    if not match:
        return None
    *parts, fraction = match.groups("0")
    try:
        return datetime(*map(int, parts), int(fraction[:6].ljust(6, "0")))
    except ValueError:
        return None


def parse_concatenated_json(line):
    """Parse concatenated JSON objects from a line, appending None if the remainder is invalid."""
    objects = []
    while line := line.lstrip(_JSON_WHITESPACE):
        try:
            value, end = _DECODER.raw_decode(line)
        except ValueError:
            value = None
        if not isinstance(value, dict):
            return [*objects, None]
        objects.append(value)
        line = line[end:]
    return objects


def one_object(line):
    objects = parse_concatenated_json(line)
    return objects[0] if len(objects) == 1 else None


def extract_tick_fields(record):
    return tuple(
        (record or {}).get(name) for name in ("symbol", "price", "produced_at")
    )


def parse_csv_closes(text):
    header, *rows = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [[]]
    records = [dict(zip(header, row)) for row in rows]
    return [
        tuple(row.get(n) or None for n in ("company", "date", "close_price"))
        for row in records
    ]
