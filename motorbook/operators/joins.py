"""Joins that tolerate key skew on the left side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorbook.functions.common import all_of, all_not_null
from motorbook.operators.frames import union_all
from motorbook.operators.key_filter import (
    get_broadcast_threshold,
    should_use_bloom_filter,
    build_bloom_filter,
)
from motorbook.session import cached, materialize

# Approximate size of one key in a broadcast hash table.
_KEY_BYTES = 64


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark splits a skewed join only if both inputs come directly from the join's own shuffles. An input that
    was just aggregated on the join key is already partitioned by it and skips that shuffle, which disables skew
    handling. Partitioning the join by more than the plain keys (their hash, or their null-safe form)
    re-enables it at the cost of one extra shuffle of the aggregated side. There is no broadcast
    hint: Spark broadcasts a side only if its size is under the session's threshold.

    The result has the columns of `left_df`, followed by the non-key columns of `right_df`.
    """
    key_aliases = {key: f"_{key}_in_table" for key in keys}
    if match_nulls:
        condition = all_of(
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
        )
    else:
        condition = all_of(
            F.col(key) == F.col(alias) for key, alias in key_aliases.items()
        )
        condition &= F.hash(*key_aliases) == F.hash(*key_aliases.values())
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match `keys_df` on all its columns. The join is null-safe, and both sides may be skewed."""
    bloom_filter, lookup_df = _plan_membership_check(df, keys_df)
    if bloom_filter is None:
        return skew_join(df, lookup_df, keys_df.columns, "left_semi", match_nulls=True)
    return skew_join(
        df.filter(bloom_filter),
        lookup_df,
        keys_df.columns,
        "left_anti",
        match_nulls=True,
    )


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys_df`: the complement of `semi_join`."""
    return (
        flag_matching_keys(df, keys_df, "_has_key")
        .filter(~F.col("_has_key"))
        .drop("_has_key")
    )


def flag_matching_keys(df: DataFrame, keys_df: DataFrame, output_col: str) -> DataFrame:
    """Add a boolean column marking the rows that `semi_join` would keep."""
    bloom_filter, lookup_df = _plan_membership_check(df, keys_df)
    joined_df = skew_join(
        df,
        lookup_df.withColumn(output_col, F.lit(True)),
        keys_df.columns,
        match_nulls=True,
    )
    return joined_df.withColumn(
        output_col,
        (
            all_not_null(output_col)
            if bloom_filter is None
            else F.when(bloom_filter, ~all_not_null(output_col)).otherwise(False)
        ),
    )


def _plan_membership_check(
    df: DataFrame, keys_df: DataFrame
) -> tuple[Column | None, DataFrame]:
    """Return either (None, distinct keys) or (Bloom filter, its false-positive keys) for a membership check.

    False positives are found by shuffling only the key columns, and are far fewer than the rows of `keys_df`. This
    avoids shuffling full rows well after `keys_df` exceeds the broadcast threshold, and is exact at any size.
    """
    if not should_use_bloom_filter(df, keys_df):
        return None, keys_df.distinct()
    with cached(keys_df.withColumn("_wanted", F.lit(True))) as target_keys_df:
        if target_keys_df.count() * _KEY_BYTES <= get_broadcast_threshold(
            df.sparkSession
        ):
            return None, materialize(target_keys_df.drop("_wanted").distinct())
        bloom_filter = build_bloom_filter(target_keys_df.drop("_wanted"))
        grouped_keys = union_all(
            [target_keys_df, df.select(*keys_df.columns).filter(bloom_filter)]
        ).groupBy(*keys_df.columns)
        return bloom_filter, materialize(
            grouped_keys.agg(F.max("_wanted").alias("_wanted"))
            .filter("_wanted IS NULL")
            .drop("_wanted")
        )


def as_of_join(
    df: DataFrame,
    date_col: str,
    versions_df: DataFrame,
    valid_from_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Join each row to the latest version of its key with `valid_from_col` on or before the row's `date_col`.

    `versions_df` must have at most one row per key and date. Rows are first reduced to distinct dates per key, so
    each window partition is bounded by the date range, and the join never fans out to other versions.
    """
    value_cols = [
        column
        for column in versions_df.columns
        if column not in (*keys, valid_from_col)
    ]
    changes_df = versions_df.filter(all_not_null(*keys, valid_from_col)).select(
        *keys,
        F.col(valid_from_col).alias(date_col),
        F.struct(*value_cols).alias("_version"),
        F.lit(False).alias("_asks"),
    )
    lookup_dates_df = (
        df.filter(all_not_null(*keys, date_col))
        .select(*keys, date_col, F.lit(True).alias("_asks"))
        .distinct()
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_df = (
        union_all([changes_df, lookup_dates_df])
        .withColumn(
            "_version", F.last("_version", ignorenulls=True).over(running_window)
        )
        .filter("_asks")
        .select(*keys, date_col, "_version.*")
    )
    return skew_join(df, as_of_df, [*keys, date_col])
