"""Approximate and exact quantiles per group. A quantile is the value at ascending rank ceil(fraction * n)."""

import math
import sys
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorbook.functions.common import all_not_null
from motorbook.operators.joins import skew_join
from motorbook.operators.ordered import with_position

# Maximum rank error of a quantile, relative to the group size.
DEFAULT_RANK_ERROR = 1e-4
MEDIAN = Fraction(1, 2)
LOWER_QUARTILE = Fraction(1, 4)


def exact_quantile(value_col: str, fraction: Fraction) -> Column:
    """Return an aggregate expression for the exact quantile. Requires `position` and `group_size` columns."""
    reaches_target_rank = (
        F.col("position") * fraction.denominator
        >= F.col("group_size") * fraction.numerator
    )
    return F.min(F.when(reaches_target_rank, F.col(value_col)))


def rank_histogram(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, count: Column
) -> DataFrame:
    """Add `position` and `group_size` to a histogram with few bins per group, such as one bin per day."""
    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum(count).over(group_window.orderBy(value_col))
    total_count = F.sum(count).over(group_window)
    return histogram_df.withColumns(
        {"position": cumulative_count, "group_size": total_count}
    )


def aggregate_with_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fraction: Fraction,
    output_col: str,
    rank_error: float = DEFAULT_RANK_ERROR,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group with the `aggregates` and a quantile of the non-null doubles in `value_col`.

    A `rank_error` above 0 takes a single pass that shuffles only sketches. With 0, the distinct values are counted
    and ranked across range partitions; Spark's own exact percentile would hold a whole group in one task's memory.
    """
    if not 0 <= rank_error < 1:
        raise ValueError(
            f"The rank error must be at least 0 and below 1, not {rank_error}."
        )
    if rank_error > 0:
        return df.groupBy(*keys).agg(
            *aggregates,
            _approx_quantile(value_col, fraction, rank_error).alias(output_col),
        )
    counts_df = df.groupBy(*keys, value_col).agg(
        F.count_if(all_not_null(value_col)).alias("_values")
    )
    ranked_df = with_position(counts_df, keys, [value_col], weight="_values")
    quantiles_df = ranked_df.groupBy(*keys).agg(
        exact_quantile(value_col, fraction).alias(output_col)
    )
    if not aggregates:
        return quantiles_df
    return skew_join(
        df.groupBy(*keys).agg(*aggregates), quantiles_df, keys, match_nulls=True
    )


def _approx_quantile(value_col: str, fraction: Fraction, rank_error: float) -> Column:
    """Approximate a quantile. The sketch can't order NaN, so encode NaN as infinity and infinity as the max double."""
    max_double = sys.float_info.max
    encoded_value = (
        F.when(F.isnan(value_col), math.inf)
        .when(F.col(value_col) == math.inf, max_double)
        .otherwise(F.col(value_col))
    )
    # Reserve half of the error budget for merging partial sketches.
    accuracy = min(math.ceil(2 / rank_error), 2**31 - 1)
    quantile = F.percentile_approx(encoded_value, float(fraction), accuracy)
    return (
        F.when(quantile == math.inf, math.nan)
        .when(quantile == max_double, math.inf)
        .otherwise(quantile)
    )
