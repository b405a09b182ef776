"""Shared test helpers for building small archives, computing expected results in DuckDB and comparing rows."""

import io
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from motorbook import plain_sql
from motorbook.session import configure
from motorbook.sources.feeds import FEEDS, Feed
from motorbook.sources.warehouse import Table

LANDED_AT = pa.field("landed_at", pa.timestamp("us", "UTC"))
SCHEMAS = {
    **{
        feed.archive_table: pa.schema(
            [*[(f, pa.string()) for f in feed.fields], LANDED_AT]
        )
        for feed in FEEDS.values()
    },
    "landing_lines": pa.schema(
        [
            ("file_name", "string"),
            ("line_no", "int64"),
            ("folder", "string"),
            ("line_text", "string"),
            LANDED_AT,
        ]
    ),
}


def data_dir(scale: str) -> str:
    """Return the sample archive path for a scale factor, or skip the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set.")
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a new session in the same Spark application so its settings don't affect other tests."""
    session = configure(spark.newSession())
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_before_commit(table: str) -> Iterator[None]:
    """Simulate a crash after the table's files are written but before they are committed, and expect the block to raise."""
    original_commit = Table.commit

    def commit_or_crash(self: Table, *args, **kwargs) -> None:
        if self.name == table:
            raise SimulatedCrash(f"stopped at {table}")
        original_commit(self, *args, **kwargs)

    with patch.object(Table, "commit", commit_or_crash), pytest.raises(
        Exception, match=f"stopped at {table}"
    ):
        yield


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _make_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        [{"landed_at": utc("2024-06-01"), **record} for record in records],
        SCHEMAS[name],
    )


def make_raw_df(
    spark: SparkSession, feed: Feed, records: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame of raw feed records. Omitted feed fields are null."""
    return spark.createDataFrame(_make_table(feed.archive_table, records))


def evaluate(
    spark: SparkSession,
    expression: Callable[[str], Column],
    texts: Iterable[str | None],
) -> dict:
    """Map each input text to the expression's result, converting structs and arrays to tuples."""
    df = spark.createDataFrame(
        pa.table({"text": pa.array(list(texts), pa.string())})
    ).repartition(2)
    return dict(to_sorted_rows(df.select("text", expression("text").alias("value"))))


def write_archive(archive_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write the records to a Parquet archive and return its path. Omitted tables are written empty."""
    archive_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _make_table(name, tables.get(name, [])), archive_dir / f"{name}.parquet"
        )
    return str(archive_dir)


class DuckDbReference:
    """Runs reference queries on an archive in DuckDB. Each library SQL definition is materialized once, on first use."""

    def __init__(self, archive_dir: str, where: str = "true"):
        self._database = duckdb.connect()
        self._database.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            self._database.execute(
                f"CREATE VIEW {name} AS FROM '{archive_dir}/{name}.parquet' WHERE {where}"
            )

    def query(self, sql: str) -> pa.Table:
        for name in plain_sql.resolve_dependencies(sql):
            self._database.execute(
                f"CREATE TABLE IF NOT EXISTS {name} AS {plain_sql.definitions()[name]}"
            )
        return self._database.sql(sql).to_arrow_table()

    def result(self, name: str) -> pa.Table:
        return self.query(f"SELECT * FROM {name}")


def to_sorted_rows(table: DataFrame | pa.Table | Sequence[tuple]) -> list[tuple]:
    """Return rows as tuples in a deterministic order, with timestamps converted to naive UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*[column.to_pylist() for column in table.columns])
    return sorted((_normalize_value(row) for row in table), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Sequence[tuple]
) -> None:
    """Assert that rows are equal as multisets, comparing doubles to nine significant digits.

    Column names and types must also match when `expected` has a schema.
    """
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    if isinstance(expected, pa.Table):
        assert _get_column_types(actual) == _get_column_types(
            expected
        ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(
            left, right
        ), f"{left} != {right} ({len(actual_rows)} rows, {len(expected_rows)} expected)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, {len(expected_rows)} expected"


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of the columns that pass through any shuffle in the query plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return set(
        re.findall(
            r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput .*", plan.getvalue()))
        )
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].replace(" not null", ""))
        for field in table.schema
    ]


def _normalize_value(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, (tuple, list)):
        return tuple(_normalize_value(item) for item in value)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value + 0.0 if isinstance(value, float) else value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_values,
        [f"{round(value, 6) + 0.0:.7g}" for value in row if isinstance(value, float)],
        repr(row),
    )


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
