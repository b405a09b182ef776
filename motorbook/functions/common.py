"""Column expression helpers shared by all layers."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, reduce, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def built_once(build: Callable) -> Callable:
    """Memoize an expression builder per Spark application, since building a large expression takes many JVM calls."""
    cached_build = lru_cache(maxsize=16)(lambda spark_context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true if all columns are non-null. Unlike `dropna`, this does not treat NaN as missing."""
    return all_of(as_column(column).isNotNull() for column in columns)


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the text is empty or contains only spaces, tabs and line breaks."""
    return F.ltrim(text, F.lit(" \t\r\n")) == ""


def normalize_text(text: ColumnOrName) -> Column:
    """Trim spaces and lowercase the text for name and address comparisons."""
    return F.lower(F.trim(text))


def is_finite(column: ColumnOrName) -> Column:
    """Return false for positive or negative infinity, and for NaN, which Spark orders above infinity."""
    return F.abs(column) < float("inf")


def positive_or_null(column: ColumnOrName) -> Column:
    return F.when(as_column(column) > 0, as_column(column))


def non_negative_or_null(column: ColumnOrName) -> Column:
    return F.when(as_column(column) >= 0, as_column(column))


def zero_if_null(column: ColumnOrName) -> Column:
    """Replace null with 0. Unlike `fillna`, this preserves NaN."""
    return F.coalesce(column, F.lit(0))


def sum_where(condition: Column, column: ColumnOrName) -> Column:
    """Sum the column over rows matching the condition, returning 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, as_column(column))))


def ratio_or_zero(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: float = 1
) -> Column:
    """Return `numerator / denominator * scale` if the denominator is positive, otherwise 0."""
    return F.when(
        as_column(denominator) > 0, F.try_divide(numerator, denominator) * scale
    ).otherwise(0.0)


def bucketize(
    value: ColumnOrName, upper_bounds: Mapping[str, float], default_label: str
) -> Column:
    """Return the label of the first upper bound that `value` does not exceed, otherwise `default_label`."""
    labels = [
        F.when(as_column(value) <= upper_bound, label)
        for label, upper_bound in upper_bounds.items()
    ]
    return F.coalesce(*labels, F.lit(default_label))


def concat_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the true conditions, or an empty string if none is true."""
    return F.concat_ws(
        ",", *[F.when(conditions[name], name) for name in sorted(conditions)]
    )


def month_start(column: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month, returning a date."""
    return F.trunc(as_column(column).cast("date"), "month")


def in_period(day: ColumnOrName, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Check that `day` is between `start` and `end` inclusive. A null `end` is open-ended; other nulls return false."""
    day = as_column(day)
    start = as_column(start)
    end = as_column(end)
    return F.coalesce(day.between(start, F.coalesce(end, day)), F.lit(False))
