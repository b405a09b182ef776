"""Flag duplicate keys and deduplicate rows. Each operator reduces its input before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorbook.operators.joins import flag_matching_keys


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], output_col: str, among: DataFrame | None = None
) -> DataFrame:
    """Add a boolean column marking rows whose key occurs more than once. Null keys compare equal.

    `among` can supply the same keys from a DataFrame that is cheaper to count than `df`.
    """
    key_flags_df = (
        (df if among is None else among)
        .groupBy(*keys)
        .agg((F.count("*") > 1).alias(output_col))
    )
    return flag_matching_keys(
        df, key_flags_df.filter(output_col).drop(output_col), output_col
    )


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    tiebreakers: Sequence[str],
    aggregates: Mapping[str, Column] | None = None,
    costly_ties: Sequence[str] = (),
) -> DataFrame:
    """Keep the first row per key, ordered by `timestamp_col` descending, then `tiebreakers` ascending, all nulls last.

    The result has the keys, the tiebreakers, `timestamp_col`, and any `aggregates` over all of the key's rows. Row
    selection is associative, so deduplicating earlier output plus new rows picks the same rows as a full recompute.
    `costly_ties` are expensive tiebreakers that are compared last, and pruned if the caller selects none of them.
    """

    def build_latest_agg(columns: Sequence[str]) -> Column:
        sort_fields = []
        for name, expr in (
            {"_age": -F.unix_micros(timestamp_col)}
            | {column: F.col(column) for column in columns}
        ).items():
            sort_fields += [expr.isNull().alias(f"_no_{name}"), expr.alias(name)]
        return F.min(F.struct(*sort_fields, timestamp_col))

    aggregates = aggregates or {}
    latest_aggs = {"_winner": build_latest_agg(tiebreakers)} | (
        {"_whole": build_latest_agg([*tiebreakers, *costly_ties])}
        if costly_ties
        else {}
    )
    latest_df = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in {**latest_aggs, **aggregates}.items()]
    )
    columns = [f"_winner.{column}" for column in tiebreakers] + [
        f"_whole.{column}" for column in costly_ties
    ]
    return latest_df.selectExpr(
        *keys, *columns, f"_winner.{timestamp_col}", *aggregates
    )
