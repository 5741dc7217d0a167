"""Parse raw strings into prices, timestamps and dates. Invalid text yields null, never an error."""

import re
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    least,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    rpad,
    substring_index,
    when,
    zeroifnull,
)

_PLAIN_NUMBER_PATTERN = r"\A *+[+-]?\d++(?:\.\d*+)? *+\z"
# Capture groups: sign, integer digits, fractional digits, exponent.
_ANY_NUMBER_PATTERN = (
    r"\A *+([+-]?)(?=\.?\d)(\d*+)(?:\.(\d*+))?(?:[eE]([+-]?\d++))? *+\z"
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
_TIME_OF_DAY_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d++)?"
_ZONE_OFFSET_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
# Group 1 captures the local time. A UTC offset may follow a time of day, but not a date alone.
_TIMESTAMP_PATTERN = rf"\A *+({_DATE_PATTERN}(?:{_TIME_OF_DAY_PATTERN}|(?= *+\z))){_ZONE_OFFSET_PATTERN}? *+\z"
_FORMAT_FIELD_PATTERN = "yyyy|MM|dd|HH|mm|ss"

_BIGINT_DIGITS = 19


def whole_price(text: Column) -> Column:
    """Parse a decimal number and truncate it toward zero; return null on 64-bit overflow.

    Truncation is done on the string. A cast to double or decimal would round first, which turns
    259.99999999999999999999 into 260 and loses precision for prices above 2^53.
    """
    integer_part = substring_index(text, ".", 1).try_cast("bigint")
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), integer_part).when(
        text.rlike(_ANY_NUMBER_PATTERN), _apply_exponent(text)
    )


def _apply_exponent(text: Column) -> Column:
    """Return the integer part of a number after applying its exponent."""
    sign, integer, fraction, exponent = (
        regexp_extract(text, _ANY_NUMBER_PATTERN, n) for n in (1, 2, 3, 4)
    )
    digits = ltrim(concat(integer, fraction), lit("0"))
    width = length(digits) - length(fraction) + zeroifnull(exponent.try_cast("double"))
    value = concat(sign, rpad(digits, width.try_cast("int"), "0")).try_cast("bigint")
    return when(least(length(digits), width) <= 0, 0).when(
        width <= _BIGINT_DIGITS, value
    )


def parse_event_time(text: Column) -> Column:
    """Parse an ISO date or timestamp, discarding any UTC offset and keeping the local time.

    The pattern rejects other input that Spark's cast would accept, such as a year alone.
    """
    return regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_event_date(text: Column) -> Column:
    """Parse an ISO date or timestamp and return its date."""
    return parse_event_time(text).cast("date")


def parse_strict_date(text: Column) -> Column:
    """Parse an ISO date with no time component or surrounding whitespace."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_formatted_time(text: Column, formats: Sequence[str]) -> Column:
    """Parse a timestamp using the first of the numeric ``formats`` that matches exactly.

    A format contains ``yyyy``, ``MM`` and ``dd``, optionally ``HH``, ``mm`` and ``ss``, and
    separators. Spark's own patterns would also accept signed years and apply the session time zone.
    """
    candidates = (_parse_time_with_format(text, fmt) for fmt in formats)
    return coalesce(*candidates, lit(None).cast("timestamp_ntz"))


def parse_formatted_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse ``text`` with `parse_formatted_time` and return its date."""
    return parse_formatted_time(text, formats).cast("date")


def _parse_time_with_format(text: Column, fmt: str) -> Column:
    fields = re.findall(f"{_FORMAT_FIELD_PATTERN}|[A-Za-z]", fmt)
    if sorted(fields) not in (
        ["MM", "dd", "yyyy"],
        ["HH", "MM", "dd", "mm", "ss", "yyyy"],
    ):
        raise ValueError(f"{fmt!r} is not a numeric date or time format")
    format_regex = re.sub(
        _FORMAT_FIELD_PATTERN,
        lambda field: rf"(?<{field[0]}>\d{{{len(field[0])}}})",
        re.escape(fmt),
    )
    pattern = rf"\A *+{format_regex} *+\z".replace("<yyyy>", "<yyyy>(?!0000)")
    iso_template = "${yyyy}-${MM}-${dd}" + (
        " ${HH}:${mm}:${ss}" if "HH" in fields else ""
    )
    return when(
        text.rlike(pattern),
        regexp_replace(text, pattern, iso_template).try_cast("timestamp_ntz"),
    )


def widen_to_decimal(column: Column | str) -> Column:
    """Cast a 64-bit integer to decimal so that sums and small multiples don't overflow or round."""
    return (col(column) if isinstance(column, str) else column).cast("decimal(38,0)")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers exactly, truncating toward zero. The result must fit in 64 bits."""
    return call_function("div", dividend, divisor)


def ratio_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return an exact sort key for the ratio of two positive 64-bit integers.

    The key holds the integer part and 126 fractional bits, enough to distinguish any two ratios.
    """
    digits = [integer_divide(numerator, denominator)]
    remainder = numerator % denominator
    for _ in range(2):
        shifted = widen_to_decimal(remainder) * lit(Decimal(2**63))
        digits.append(integer_divide(shifted, widen_to_decimal(denominator)))
        remainder = shifted % widen_to_decimal(denominator)
    return array(*digits)


def exceeds_percent_change(percent: int, price: Column, base: Column) -> Column:
    """Return whether ``price`` differs from ``base`` by more than ``percent``%, without rounding."""
    return (
        F.abs(widen_to_decimal(price) - widen_to_decimal(base)) * 100
        > F.abs(widen_to_decimal(base)) * percent
    )
