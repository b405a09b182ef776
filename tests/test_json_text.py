"""Tests for parsing JSON objects from strings. The malformed inputs are synthetic."""

import json
import random

from pyspark.sql import functions as F

from motorbook.functions.json_text import (
    is_plain_object,
    object_members,
    parse_object,
    parse_object_verbatim,
    parse_plain_object,
)
from tests.awkward import MALFORMED_LINES
from tests.support import evaluate

FIELDS = ("a", "b")


def parse_with_stdlib(text: str) -> dict | None:
    """Parse an object with Python's json module, keeping numbers as their source text. Return None for other input."""
    try:
        value = json.loads(text, parse_int=str, parse_float=str)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def generate_corrupted_json() -> set[str]:
    rng = random.Random(5)
    texts = set(MALFORMED_LINES)
    values = [
        '"x"',
        '""',
        r'"q\"}é"',
        "1",
        "-0",
        "1.50",
        "120.25",
        "12345678.5",
        "1e3",
        "true",
        "null",
    ]
    values += ['":5,"', '"a"', '": "', "9223372036854775807", "9223372036854775808"]
    for _ in range(1500):
        members = [
            f'"{rng.choice("abc")}":{rng.choice(["", " "])}{rng.choice(values)}'
            for _ in range(3)
        ]
        text = "{" + ",".join(members[: rng.randrange(4)]) + "}"
        offset = rng.randrange(len(text) + 1)
        texts |= {
            text,
            text[:offset]
            + rng.choice(["", '"', ",", "}", "]", "0", "\t", "\\"])
            + text[offset + 1 :],
        }
    return texts


def test_parse_object_accepts_only_a_single_complete_object(either_mode):
    actual = evaluate(
        either_mode,
        lambda text: parse_object(text, FIELDS).isNotNull(),
        generate_corrupted_json(),
    )
    assert actual == {text: parse_with_stdlib(text) is not None for text in actual}


def test_verbatim_parser_preserves_value_formatting(spark):
    def get_expected_values(text: str) -> tuple | None:
        if (record := parse_with_stdlib(text)) is None:
            return None
        return tuple(
            {True: "true"}.get(record.get(field), record.get(field)) for field in FIELDS
        )

    actual = evaluate(
        spark,
        lambda text: parse_object_verbatim(text, FIELDS),
        generate_corrupted_json(),
    )
    assert {
        text: value
        for text, value in actual.items()
        if value != get_expected_values(text)
    } == {}


def test_is_plain_object_rejects_malformed_json_and_undeclared_fields(spark):
    actual = evaluate(
        spark, lambda text: is_plain_object(text, FIELDS), generate_corrupted_json()
    )
    accepted = [
        parse_with_stdlib(text) for text, is_plain in actual.items() if is_plain
    ]
    assert len(accepted) > 100
    assert all(
        record is not None and record.keys() <= set(FIELDS) for record in accepted
    )


def test_plain_object_parser_matches_verbatim_parser(spark):
    def apply_both_parsers(text: str):
        parsed = F.array(
            parse_plain_object(text, FIELDS), parse_object_verbatim(text, FIELDS)
        )
        return F.when(is_plain_object(text, FIELDS), parsed)

    integers = ("0", "-0", "2", "-131072", "9999999", "10000000")
    numbers = [
        f"{integer}.{fraction:0{width}}"
        for integer in integers
        for width in (1, 2, 3)
        for fraction in range(100)
    ]
    actual = evaluate(
        spark,
        apply_both_parsers,
        generate_corrupted_json() | {f'{{"a": {number}}}' for number in numbers},
    )
    assert {
        text: parsed
        for text, parsed in actual.items()
        if parsed and parsed[0] != parsed[1]
    } == {}


def test_object_members_returns_types_and_complete_values(spark):
    long_text = "x " * 50_000
    text = f'{{"n": 1, "n": 9223372036854775808, "o": {{ "k" : [1.50, "a ]b"] }}, "l": [ ], "z": null, "s": "{long_text}"}}'
    assert evaluate(spark, object_members, [text, "{}", "[]"]) == {
        text: (
            ("n", "double", "9223372036854775808"),
            ("o", "struct", '{"k":[1.50,"a ]b"]}'),
            ("l", "array", "[]"),
            ("z", "null", None),
            ("s", "string", long_text),
        ),
        "{}": (),
        "[]": None,
    }


def test_deeply_nested_value_does_not_affect_sibling_members(spark):
    nested = {
        depth: '{"k":[' * depth + '1.50,"]},:"' + "]}" * depth
        for depth in (1, 4, 5, 50)
    }
    texts = {
        depth: f'{{"a": {value.replace("[", "[ ")} , "n": 1e3, "s": "12"}}'
        for depth, value in nested.items()
    }
    assert evaluate(spark, object_members, texts.values()) == {
        texts[depth]: (
            ("a", "struct", value),
            ("n", "double", "1e3"),
            ("s", "string", "12"),
        )
        for depth, value in nested.items()
    }
