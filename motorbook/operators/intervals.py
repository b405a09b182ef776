"""Interval operators: sessionization and overlap detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorbook.functions.common import in_period, month_start
from motorbook.operators.joins import skew_join

ROWS_PER_BUCKET = 2_000
MAX_SALT_BUCKETS = 1_024


def sessionize_intervals(
    df: DataFrame, keys: Sequence[str], start: Column, end: Column, max_gap: int
) -> DataFrame:
    """Group intervals into sessions in which each starts at most `max_gap` after the maximum preceding end.

    Adds the session number `run` and `gap`, which is null for a key's first interval. `start` and `end` are numeric.
    Each key is processed by a single task, so pre-aggregate its intervals to one per calendar unit.
    """
    window = Window.partitionBy(*keys).orderBy("_start")
    max_prev_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    session_id = F.count_if(F.col("gap") > max_gap).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    gaps_df = df.withColumn("_start", start).withColumn(
        "gap", F.col("_start") - max_prev_end
    )
    return gaps_df.withColumn("run", session_id).drop("_start")


def find_overlapping_pairs(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    start_col: str,
    end_col: str,
    rows_per_lane: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Return each key's pairs of intervals that overlap by at least a day, as structs `earlier` and `later`.

    A null end means open-ended. Two intervals overlap if one starts inside the other, so each interval is exploded
    only to the months that it covers and in which an interval with the same key starts. The cost then scales with
    the number of overlaps, not quadratically with group size. Large groups are also salted into buckets of about
    `rows_per_lane` rows to spread the join across tasks.
    """
    interval = F.struct(start_col, id_col, end_col)
    num_buckets = F.least(F.ceil(F.count("*") / rows_per_lane), F.lit(MAX_SALT_BUCKETS))
    group_stats_df = df.groupBy(*keys).agg(
        F.collect_set(month_start(start_col)).alias("months"),
        num_buckets.alias("lanes"),
        F.count("*").alias("size"),
    )
    candidates_df = skew_join(
        df, group_stats_df.filter(F.col("size") > 1), keys, "inner"
    )

    covered_months = F.filter(
        "months", lambda month: in_period(month, month_start(start_col), end_col)
    )
    earlier_df = candidates_df.select(
        *keys,
        "lanes",
        interval.alias("earlier"),
        F.explode(covered_months).alias("month"),
    )
    earlier_df = earlier_df.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    later_df = candidates_df.select(
        *keys,
        interval.alias("later"),
        month_start(start_col).alias("month"),
        F.pmod(F.xxhash64(id_col), F.col("lanes")).alias("lane"),
    )
    earlier, later = F.col("earlier"), F.col("later")
    return (
        earlier_df.join(later_df, [*keys, "month", "lane"])
        .filter(
            (earlier < later)
            & in_period(later[start_col], earlier[start_col], earlier[end_col])
        )
        .select(*keys, earlier, later)
    )
