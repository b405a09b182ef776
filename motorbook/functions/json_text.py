"""Strict parsing of text that must contain exactly one JSON object.

`from_json` stops after the first value, so it accepts `{"a": 1} junk` as a valid record. To reject such input, the
text is parsed as the first element of a two-element array whose second element is a sentinel holding the text's hash.
The sentinel is parsed as the second and final element only if the text is one complete value with no trailing content.
"""

import json
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from motorbook.functions.common import ColumnOrName, as_column, built_once

# The parser recovers from some errors and continues parsing; it populates this column when it does.
_CORRUPT_RECORD_COLUMN = "_damage"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Maximum nesting depth handled by the regex. Deeper input falls back to a token-by-token scan.
_PATTERN_DEPTH = 8

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NESTED = (
    rf'[\[{{](?:{_STRING}|[^"\[\]{{}}]++|' * _PATTERN_DEPTH
    + "(?!)"
    + r")*+[\]}]" * _PATTERN_DEPTH
)
# Matches one top-level member and captures its raw value, or only the opening quote for a string.
_MEMBER = (
    rf'\G\s*+[{{,]\s*+{_STRING}\s*+:\s*+(?=("|{_NESTED}|[\w.+-]++))(?:{_STRING}|\1)'
)
_TOKEN = rf"{_STRING}|[\w.+-]++|\S"
# Detect values that the parser might reformat: nested values and unquoted numbers.
_NESTED_VALUE = r'"\s*+:\s*+[\[{]'
_UNQUOTED_VALUE = r'"\s*+:\s*+[-\d\[{]'
# Captures the text before the next number outside a string, then the number itself.
_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++)*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}}])'
# Printable ASCII that needs no JSON escaping. Java matches an enumerated character class faster than ranges.
_PLAIN_CHARACTERS = re.escape(
    "".join(chr(code) for code in range(32, 127) if chr(code) not in '"\\')
)
# Short, simple numbers that round-trip through the parser unchanged.
_PLAIN_NUMBER = r"(?:0|-?[1-9]\d{0,6})(?:\.(?:\d?[1-9]|0))?"
_PLAIN_VALUE = rf'(?:"[{_PLAIN_CHARACTERS}]*"|{_PLAIN_NUMBER}|true|false|null)'


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once regardless of how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _parse_with_sentinel(
    text: Column,
    record_type: DataType,
    sentinel_field: str,
    alias_schema: StructType | None = None,
) -> Column:
    def build_envelope_schema(item_type: DataType) -> StructType:
        return StructType(
            [
                StructField("_items", ArrayType(item_type)),
                StructField(_CORRUPT_RECORD_COLUMN, StringType()),
            ]
        )

    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit('{"_items":['),
        text,
        F.lit(f',{{{json.dumps(sentinel_field)}:"'),
        sentinel,
        F.lit('"}]}'),
    )
    parsed = F.from_json(
        wrapped_json, build_envelope_schema(record_type), _STRICT_JSON_OPTIONS
    )
    if alias_schema:
        parsed, sentinel_field = (
            parsed.cast(build_envelope_schema(alias_schema)),
            alias_schema.names[0],
        )

    def extract_record(envelope: Column) -> Column:
        items = envelope["_items"]
        is_valid = (
            envelope[_CORRUPT_RECORD_COLUMN].isNull()
            & (F.size(items) == 2)
            & (F.get(items, 1)[sentinel_field] == sentinel)
        )
        return F.when(is_valid, F.get(items, 0))

    return _let(parsed, extract_record)


def build_string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def parse_object(
    text: ColumnOrName, fields: Sequence[str], aliases: Sequence[str] = ()
) -> Column:
    """Parse the given fields into a struct of strings, or return null if `text` is not exactly one JSON object.

    Field names are case-sensitive; pass `aliases` for all fields if any differ only in case. Strings are returned
    unquoted, other values as JSON text, and missing fields or JSON nulls as null. For duplicate keys, the last
    value is kept.
    """
    return _parse_with_sentinel(
        as_column(text),
        build_string_schema(fields),
        fields[0],
        build_string_schema(aliases),
    )


def is_plain_object(text: ColumnOrName, fields: Sequence[str]) -> Column:
    """Check with a fast regex, without parsing, that `text` is one JSON object with no keys outside `fields`.

    Only flat objects with plain ASCII and short numbers match, so false does not imply that the text is invalid.
    """
    member_pattern = rf' *+"(?:{"|".join(map(re.escape, fields))})": *+{_PLAIN_VALUE}'
    return as_column(text).rlike(
        rf"\A\{{{member_pattern}(?:,{member_pattern})*+\}}[ \r]*\z"
    )


def parse_plain_object(text: ColumnOrName, fields: Sequence[str]) -> Column:
    """Parse text that satisfies `is_plain_object`; a fast path for `parse_object_verbatim` that skips validation."""
    return F.from_json(text, build_string_schema(fields))


@built_once
def object_members(text: str) -> Column:
    """Return the top-level members as `array<struct<name, kind, value>>`, or null if `text` is not one JSON object.

    `kind` is string, bigint, double, boolean, struct, array or null. `value` is the unquoted content for a string,
    null for JSON null, and otherwise the raw text with whitespace between tokens removed. For duplicate keys, only
    the last member is kept.
    """
    text = as_column(text)
    parsed = F.map_entries(
        _parse_with_sentinel(text, MapType(StringType(), StringType()), "seal")
    )
    members = _let(
        parsed,
        lambda entries: F.zip_with(
            entries, _extract_raw_values(text, F.size(entries)), _build_member_struct
        ),
    )
    return _let(members, _deduplicate_members)


def parse_object_verbatim(
    text: str, fields: Sequence[str], aliases: Sequence[str] = ()
) -> Column:
    """Parse like `parse_object`, but preserve number formatting: 1.50 is not normalized to 1.5."""

    def select_fields(members: Column) -> Column:
        def build_struct(values_by_name: Column) -> Column:
            return F.struct(
                *[
                    values_by_name[field].alias(alias)
                    for field, alias in zip(fields, aliases or fields)
                ]
            )

        return F.when(
            members.isNotNull(),
            _let(F.map_from_arrays(members["name"], members["value"]), build_struct),
        )

    # For a flat object, quoting the numbers is sufficient and several times faster than extracting each member.
    parsed_flat = _let(
        F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"'),
        lambda quoted: parse_object(quoted, fields, aliases),
    )
    return (
        F.when(~F.col(text).rlike(_UNQUOTED_VALUE), parse_object(text, fields, aliases))
        .when(
            F.col(text).rlike(_NESTED_VALUE), _let(object_members(text), select_fields)
        )
        .otherwise(parsed_flat)
    )


def _extract_raw_values(text: Column, expected_count: Column) -> Column:
    """Extract the `expected_count` raw top-level values of a well-formed object; strings yield only the opening quote."""

    def build_state(
        position: Column, depth: Column, start: Column, values: Column
    ) -> Column:
        return F.struct(
            position.alias("place"),
            depth.alias("depth"),
            start.alias("start"),
            values.alias("values"),
        )

    def scan_tokens(tokens: Column) -> Column:
        def consume_token(state: Column, token: Column) -> Column:
            position = state["place"] + 1
            depth = state["depth"]
            start = state["start"]
            value = F.regexp_replace(
                F.array_join(F.slice(tokens, start, position - start), ""),
                r'(?s)\A".*',
                '"',
            )
            updated_values = F.when(
                (depth == 1) & token.isin(",", "}"),
                F.array_append(state["values"], value),
            )
            return build_state(
                position,
                depth
                + token.isin("{", "[").cast("int")
                - token.isin("}", "]").cast("int"),
                F.when((depth == 1) & (token == ":"), position + 1).otherwise(start),
                updated_values.otherwise(state["values"]),
            )

        return F.aggregate(
            tokens,
            build_state(*[F.lit(0)] * 3, F.array().cast("array<string>")),
            consume_token,
        )["values"]

    scanned_values = _let(F.regexp_extract_all(text, F.lit(_TOKEN), 0), scan_tokens)
    matched_values = F.regexp_extract_all(text, F.lit(_MEMBER), 1)
    return _let(
        matched_values,
        lambda values: F.when(F.size(values) == expected_count, values).otherwise(
            scanned_values
        ),
    )


def _build_member_struct(entry: Column, written: Column) -> Column:
    kind = (
        F.when(entry["value"].isNull(), "null")
        .when(written == '"', "string")
        .when(written.startswith("{"), "struct")
        .when(written.startswith("["), "array")
        .when(written.isin("true", "false"), "boolean")
        .when(
            written.rlike(r"\A-?\d+\z") & written.try_cast("bigint").isNotNull(),
            "bigint",
        )
        .when(written.rlike(r"\A-?\d[\d.eE+-]*\z"), "double")
        .otherwise("string")
    )
    is_nested = written.startswith("{") | written.startswith("[")
    value = (
        F.when(entry["value"].isNull() | (written == '"'), entry["value"])
        .when(is_nested, F.regexp_replace(written, rf"({_STRING})|\s++", "$1"))
        .otherwise(written)
    )
    return F.struct(
        entry["key"].alias("name"), kind.alias("kind"), value.alias("value")
    )


def _deduplicate_members(members: Column) -> Column:
    names = members["name"]

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(names, index + 2, F.size(members)), member["name"]
        )

    has_unique_names = F.size(F.array_distinct(names)) == F.size(members)
    return F.when(has_unique_names, members).otherwise(
        F.filter(members, is_last_occurrence)
    )
