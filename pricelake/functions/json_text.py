"""Strict parsing of JSON objects.

``from_json`` alone loses data silently in two ways: it ignores content after the first object, and
it converts decimals to double even for string fields. This module uses regular expressions to find
value boundaries, and still relies on ``from_json`` to validate and decode the values.

Both support only a limited nesting depth. In potentially deeper input, nested containers are first
validated and replaced, innermost first, so arbitrary depth is supported.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_position,
    arrays_zip,
    concat,
    from_json,
    get,
    json_object_keys,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from pricelake.functions.binding import let

# Deeply nested JSON is split at multiples of this depth. The patterns match up to twice this depth.
_LAYER_DEPTH = 8

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Control characters never appear in valid JSON: one is a split marker, four are bracket placeholders.
_CUT = "\x05"
_BRACKETS = "[]{}"
_HIDDEN_BRACKETS = "\x01\x02\x03\x04"


def _build_container_pattern(depth: int) -> str:
    inner = f"|{_build_container_pattern(depth - 1)}" if depth > 1 else ""
    return rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING_PATTERN}{inner})*+[\]}}]'


_MANY_BRACKETS_PATTERN = rf"\A(?:[^\[{{]*+[\[{{]){{{2 * _LAYER_DEPTH + 1}}}"
_SHALLOW_RUN_OR_BRACKET_PATTERN = rf'(?s)(?:[^"\[\]{{}}]++|{_STRING_PATTERN}|{_build_container_pattern(_LAYER_DEPTH)})++|".*+|.'
_CONTAINER_PATTERN = _build_container_pattern(2 * _LAYER_DEPTH)
_SINGLE_OBJECT_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}(?=\{{){_CONTAINER_PATTERN}{_WHITESPACE_PATTERN}\z"
)
_NEXT_FRAGMENT_PATTERN = (
    rf"(?s)\G{_WHITESPACE_PATTERN}((?=\{{){_CONTAINER_PATTERN}|.++)"
)
_NEXT_VALUE_PATTERN = rf"\G{_WHITESPACE_PATTERN}[{{,]{_WHITESPACE_PATTERN}{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}({_STRING_PATTERN}|{_CONTAINER_PATTERN}|[^\s,}}]++)"
_NEXT_ELEMENT_PATTERN = rf"\G{_WHITESPACE_PATTERN}[\[,]{_WHITESPACE_PATTERN}({_STRING_PATTERN}|{_CONTAINER_PATTERN}|[^\s,\]]++)"
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:\A{_WHITESPACE_PATTERN}\{{)?+(?:[^"\[{{:]++|{_STRING_PATTERN}|:{_WHITESPACE_PATTERN}(?![-\d])|{_CONTAINER_PATTERN})*+:{_WHITESPACE_PATTERN})'
    rf"({_NUMBER_PATTERN})"
)

_CORRUPT_RECORD_COLUMN = "_unreadable"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_json_object(text: Column, schema_ddl: str) -> Column:
    """Parse text that should be exactly one JSON object; check the result with `is_parsed`.

    ``schema_ddl`` is a DDL field list. Numbers in string fields keep their original text, and
    duplicate keys resolve to the last value.
    """
    return let(
        truncate_nesting(text),
        lambda truncated: parse_shallow_object(truncated, schema_ddl),
    )


def parse_shallow_object(text: Column, schema_ddl: str) -> Column:
    """Like `parse_json_object`, for text already processed by `truncate_nesting`."""
    quoted = regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')
    single_object = when(text.rlike(_SINGLE_OBJECT_PATTERN), quoted)
    return from_json(
        single_object,
        f"{schema_ddl}, {_CORRUPT_RECORD_COLUMN} string",
        _STRICT_JSON_OPTIONS,
    )


def truncate_nesting(text: Column) -> Column:
    """Replace deeply nested containers with empty arrays, preserving whether the JSON is valid."""

    def validate_and_replace(container: Column) -> Column:
        wrapped = concat(lit('{"part":'), container, lit("}"))
        parsed = from_json(
            wrapped,
            f"other string, {_CORRUPT_RECORD_COLUMN} string",
            _STRICT_JSON_OPTIONS,
        )
        return when(let(parsed, is_parsed), "[]").otherwise("!")

    return _rewrite_deep_containers(text, validate_and_replace)


def _rewrite_deep_containers(
    text: Column, rewrite: Callable[[Column], Column]
) -> Column:
    """Apply ``rewrite`` to containers every `_LAYER_DEPTH` levels, ignoring brackets in strings.

    Content nested at most one layer deep is matched as a single token, so few brackets are counted.
    """

    def consume_token(acc: Column, token: Column) -> Column:
        depth, output = acc["depth"], acc["done"]
        is_opening = token.isin("[", "{")
        is_closing = token.isin("]", "}")
        outer_depth = depth - is_closing.cast("int")
        is_boundary = (outer_depth > 0) & (outer_depth % _LAYER_DEPTH == 0)
        container = substring_index(output, _CUT, -1)
        prefix = left(output, length(output) - length(container) - 1)
        output = (
            when(is_opening & is_boundary, concat(output, lit(_CUT), token))
            .when(
                is_closing & is_boundary,
                concat(prefix, rewrite(concat(container, token))),
            )
            .otherwise(concat(output, token))
        )
        return struct(
            (outer_depth + is_opening.cast("int")).alias("depth"), output.alias("done")
        )

    tokens = regexp_extract_all(text, lit(_SHALLOW_RUN_OR_BRACKET_PATTERN), 0)
    initial_state = struct(lit(0).alias("depth"), lit("").alias("done"))
    rewritten = aggregate(tokens, initial_state, consume_token)["done"]
    return when(text.rlike(_MANY_BRACKETS_PATTERN), rewritten).otherwise(text)


def build_parsed_object(**fields: Column) -> Column:
    """Build a successful `parse_json_object` result from fields extracted by other means."""
    values = fields | {_CORRUPT_RECORD_COLUMN: lit(None).cast("string")}
    return struct(*(value.alias(name) for name, value in values.items()))


def is_parsed(parsed: Column) -> Column:
    """Return whether `parse_json_object` succeeded. On failure, the field values are undefined."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def split_json_fragments(line: Column) -> Column:
    """Split a line after each top-level object. Any non-object remainder is the last fragment."""
    return regexp_extract_all(truncate_nesting(line), lit(_NEXT_FRAGMENT_PATTERN), 1)


def parse_concatenated_objects(
    line: Column, parse: Callable[[Column], Column]
) -> Column:
    """Split concatenated JSON objects and ``parse`` each into a `parse_json_object` result.

    The first malformed fragment represents the rest of the line and is the last array element.
    """
    return let(
        transform(split_json_fragments(line), parse), _truncate_after_first_failure
    )


def _truncate_after_first_failure(parsed: Column) -> Column:
    failure_pos = array_position(transform(parsed, is_parsed), False).cast("int")
    return when(failure_pos > 0, F.slice(parsed, 1, failure_pos)).otherwise(parsed)


def extract_json_members(text: Column) -> Column:
    """Return a valid object's members as structs of ``name`` and ``json`` (the raw value).

    For duplicate keys, only the last occurrence is returned.
    """
    names = json_object_keys(truncate_nesting(text)).alias("name")
    masked = _rewrite_deep_containers(
        text, lambda container: translate(container, _BRACKETS, _HIDDEN_BRACKETS)
    )
    values = transform(
        regexp_extract_all(masked, lit(_NEXT_VALUE_PATTERN), 1),
        lambda value: translate(value, _HIDDEN_BRACKETS, _BRACKETS),
    )
    return let(reverse(arrays_zip(names, values.alias("json"))), _deduplicate_by_name)


def extract_json_elements(text: Column, key: str) -> Column:
    """Return the raw JSON elements of the array at ``key``.

    ``text`` must be a valid object already processed by `truncate_nesting`. The result is null
    unless the last occurrence of the key holds an array.
    """
    reverse_index = array_position(reverse(json_object_keys(text)), key).cast("int") - 1
    member = get(
        reverse(regexp_extract_all(text, lit(_NEXT_VALUE_PATTERN), 1)), reverse_index
    )
    return when(
        member.startswith("["),
        regexp_extract_all(member, lit(_NEXT_ELEMENT_PATTERN), 1),
    )


def _deduplicate_by_name(members: Column) -> Column:
    names = members["name"]
    deduplicated = F.filter(
        members, lambda member, i: array_position(names, member["name"]) == i + 1
    )
    return when(size(array_distinct(names)) == size(names), members).otherwise(
        deduplicated
    )


def json_type(value: Column) -> Column:
    """Infer the type name of a valid JSON value from its first character."""
    first_char = substring(value, 1, 1)
    return (
        when(first_char == '"', "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def unquote_json_value(value: Column) -> Column:
    """Decode a JSON string; return any other value unchanged."""
    decoded = get(from_json(concat(lit("["), value, lit("]")), "array<string>"), 0)
    return when(value.startswith('"'), decoded).otherwise(value)
