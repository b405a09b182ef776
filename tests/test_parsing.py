"""Tests for parsing dates, timestamps, numbers and booleans. The malformed inputs are synthetic."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from motorbook.functions import parsing
from motorbook.functions.common import is_blank
from tests.awkward import DATE_STYLES, TIME_STYLES
from tests.support import evaluate

CASES = {
    "date": (
        parsing.parse_date,
        {
            "2024-02-29": date(2024, 2, 29),
            "01-02-2024": date(2024, 2, 1),
            "01/02/2024": date(2024, 1, 2),
            "13/02/2024": date(2024, 2, 13),
            "2024/02/03": date(2024, 2, 3),
            "9999-12-31": date(9999, 12, 31),
            **dict.fromkeys(
                [
                    None,
                    "",
                    "2024-2-3",
                    "2023-02-29",
                    "31/04/2024",
                    " 2024-01-05",
                    "2024-01-05\n",
                ]
            ),
            **dict.fromkeys(["2024-01-05 10:00:00", "01-15-2024", "٢٠٢٤-01-05"]),
        },
    ),
    "incident date": (
        lambda column: parsing.parse_date(column, parsing.INCIDENT_DATE_FORMATS),
        {
            "01-15-2024": date(2024, 1, 15),
            "02-46-2024": date(2024, 2, 15),
            "03-04-2024": date(2024, 4, 3),
            **dict.fromkeys(["02-15-2024", "12-31-2024", "01-00-2024", "13-99-2024"]),
        },
    ),
    "update time": (
        lambda column: parsing.parse_timestamp(column, parsing.UPDATE_TIME_FORMATS),
        {
            "05-03-2024 10:30": datetime(2024, 3, 5, 10, 30),
            "05/03/2024 10:30:07": datetime(2024, 5, 3, 10, 30, 7),
            "2024-03-05T10:30:07.5": datetime(2024, 3, 5, 10, 30, 7, 500_000),
            " 2024-3-5 ": datetime(2024, 3, 5),
            "2024": datetime(2024, 1, 1),
            **dict.fromkeys(
                [None, "", "10:30", "1704189600", "2024-03-05 25:00:00", "05/03/2024"]
            ),
            **dict.fromkeys(["20240-03-05", "02024-03-05 10:30:00"]),
        },
    ),
    "reading time": (
        lambda column: parsing.parse_timestamp(column, parsing.READING_TIME_FORMATS),
        {
            "13/03/2024 10:30:00": datetime(2024, 3, 13, 10, 30),
            "2024-03-05T00:30:00+02:00": datetime(2024, 3, 4, 22, 30),
            "2024-03-05 10:30": datetime(2024, 3, 5, 10, 30),
            "05-03-2024 10:30": None,
        },
    ),
    "own pattern before the lenient reading": (
        lambda column: parsing.parse_timestamp(column, ["yyyy-dd-MM HH:mm"]),
        {
            "2024-05-03 10:30": datetime(2024, 3, 5, 10, 30),
            "2024-05-03": datetime(2024, 5, 3),
        },
    ),
    "own pattern after an ISO one": (
        lambda column: parsing.parse_timestamp(
            column, ["yyyy-MM-dd HH:mm", "yyyy-dd-MM HH:mm"]
        ),
        {
            "2024-05-03 10:30": datetime(2024, 5, 3, 10, 30),
            "2024-25-03 10:30": datetime(2024, 3, 25, 10, 30),
        },
    ),
    "integer": (
        parsing.parse_integer,
        {
            "700": 700,
            " 700.9 ": 700,
            ".5": 0,
            "-0.9": 0,
            "+7.": 7,
            "-2147483648": -(2**31),
        }
        | dict.fromkeys([None, "", ".", "-", "7e2", "good", "2147483648", "1.2.3"]),
    ),
    "number": (
        parsing.parse_number,
        {"120.50": 120.5, " 1e2\t": 100.0, "-25": -25.0, "Infinity": float("inf")}
        | dict.fromkeys([None, "", "1,200.00", "$80.00", "54.0 mph"]),
    ),
    "boolean": (
        parsing.parse_boolean,
        dict.fromkeys(["t", "TRUE", " y ", "Yes", "1"], True)
        | dict.fromkeys(["F", "false", "n", "NO\t", "0"], False)
        | dict.fromkeys([None, "", "on", "2"]),
    ),
    "blank": (
        is_blank,
        {"": True, " \t\r\n": True, " x ": False, " ": False, None: None},
    ),
}


@pytest.mark.parametrize("kind", CASES)
def test_parses_strings_as_documented(either_mode, kind):
    parse, expected = CASES[kind]
    assert evaluate(either_mode, parse, expected) == expected


def generate_corrupted_texts(formats: tuple[str, ...]) -> set[str]:
    rng, texts = random.Random(3), set()
    for _ in range(800):
        timestamp = datetime(
            2024,
            rng.randint(1, 12),
            rng.randint(1, 29),
            rng.randrange(24),
            rng.randrange(60),
        )
        text = timestamp.strftime(rng.choice(formats))
        index = rng.randrange(len(text))
        texts |= {
            text,
            text[:index]
            + rng.choice(["", "0", "3", "9", "/", " "])
            + text[index + 1 :],
        }
    # Spark's cast accepts years with more than four digits, but the feed parsers reject them; see CASES.
    return {text for text in texts if not text.strip()[:5].isdigit()}


@pytest.mark.parametrize(
    "formats", [parsing.DATE_FORMATS, parsing.INCIDENT_DATE_FORMATS]
)
def test_date_fast_paths_match_naive_parser(spark, formats):
    def naive_parse(column: str):
        return F.coalesce(*[F.try_to_date(column, pattern) for pattern in formats])

    texts = generate_corrupted_texts(DATE_STYLES)
    assert evaluate(
        spark, lambda column: parsing.parse_date(column, formats), texts
    ) == evaluate(spark, naive_parse, texts)


@pytest.mark.parametrize(
    "formats", [parsing.UPDATE_TIME_FORMATS, parsing.READING_TIME_FORMATS]
)
def test_timestamp_fast_paths_match_naive_parser(spark, formats):
    def naive_parse(column: str):
        return F.coalesce(
            *[F.try_to_timestamp(column, F.lit(pattern)) for pattern in formats],
            F.try_to_timestamp(column),
        )

    texts = generate_corrupted_texts(
        (*TIME_STYLES, "%m/%d/%Y %H:%M", "%Y/%m/%d %H:%M:%S")
    )
    assert evaluate(
        spark, lambda column: parsing.parse_timestamp(column, formats), texts
    ) == evaluate(spark, naive_parse, texts)
