"""Order-dependent operators for groups that may be too large for one task.

A window sends each group to a single task. These operators split a group into range partitions, run the
window within each partition, and handle the boundaries using a table with one row per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorbook.operators.frames import union_all
from motorbook.session import materialize

# Groups up to this size are processed by a single task.
MAX_UNSPLIT_GROUP_ROWS = 50_000

_RANGE_ID_COLUMN = "_slice"


def has_large_group(
    rows: DataFrame, keys: Sequence[str], limit: int = MAX_UNSPLIT_GROUP_ROWS
) -> bool:
    """Check whether any key has more than `limit` rows. Triggers a Spark job that reads only the key columns."""
    return not rows.groupBy(*keys).count().filter(F.col("count") > limit).isEmpty()


def _partition_by_range(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition the rows and add the partition ID. The bounds are sampled, so the result is materialized."""
    return materialize(
        rows.repartitionByRange(*columns).withColumn(
            _RANGE_ID_COLUMN, F.spark_partition_id()
        )
    )


def with_next_value(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    split_groups: bool = True,
) -> DataFrame:
    """Add the lead of the first `order_by` column within each group; null for the last row. Nulls sort first.

    Pass `split_groups=False` only if the groups are known to be small; it saves a shuffle.
    """
    if not split_groups:
        return rows.withColumn(
            output_col,
            F.lead(order_by[0]).over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    partitioned_df = _partition_by_range(rows, [*keys, *order_by])
    # Copy each partition's first row into the previous partition so that `lead` works across the boundary.
    boundary_df = (
        partitioned_df.groupBy(_RANGE_ID_COLUMN)
        .agg(F.min(F.struct(*keys, *order_by)).alias("first"))
        .select(
            F.lag(_RANGE_ID_COLUMN)
            .over(Window.orderBy(_RANGE_ID_COLUMN))
            .alias(_RANGE_ID_COLUMN),
            "first.*",
            F.lit(True).alias("_lent"),
        )
    )
    partition_window = Window.partitionBy(*keys, _RANGE_ID_COLUMN).orderBy(
        *order_by, "_lent"
    )
    lead_df = union_all([partitioned_df, boundary_df]).withColumn(
        output_col, F.lead(order_by[0]).over(partition_window)
    )
    return lead_df.filter(F.col("_lent").isNull()).drop(_RANGE_ID_COLUMN, "_lent")


def with_scd2_validity(
    versions_df: DataFrame,
    keys: Sequence[str],
    tiebreakers: Sequence[str],
    split_groups: bool = True,
) -> DataFrame:
    """Build an SCD Type 2 history from versions with a `valid_from` by adding `valid_to` and `is_current`."""
    history_df = with_next_value(
        versions_df, keys, ["valid_from", *tiebreakers], "valid_to", split_groups
    )
    return history_df.withColumn("is_current", F.isnull("valid_to"))


def with_position(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: str | None = None,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add `position`, the 1-based row number within each group, and `group_size`.

    With no keys, all rows form one group. With a `weight` column, `position` is the cumulative weight including
    the current row. `slice_by` can supply evenly distributed partition IDs that are non-decreasing in `order_by`,
    such as the leading bits of a hash; otherwise the range bounds are sampled from the data.
    """
    if not keys:
        return with_position(
            rows.withColumn("_all", F.lit(0)), ["_all"], order_by, weight, slice_by
        ).drop("_all")
    partitioned_df = (
        _partition_by_range(rows, [*keys, *order_by])
        if slice_by is None
        else rows.withColumn(_RANGE_ID_COLUMN, slice_by)
    )
    # A single struct key makes the join null-safe and lets it reuse the window's partitioning.
    partitioned_df = partitioned_df.withColumn(
        _RANGE_ID_COLUMN,
        F.struct(
            F.struct(*keys).alias("group"), F.col(_RANGE_ID_COLUMN).alias("number")
        ),
    )
    weighted_count = F.sum(F.lit(1) if weight is None else weight)

    group_window = Window.partitionBy(f"{_RANGE_ID_COLUMN}.group")
    offsets_df = (
        partitioned_df.groupBy(_RANGE_ID_COLUMN)
        .agg(weighted_count.alias("size"))
        .select(
            _RANGE_ID_COLUMN,
            (
                F.sum("size").over(group_window.orderBy(f"{_RANGE_ID_COLUMN}.number"))
                - F.col("size")
            ).alias("_offset"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    partition_window = (
        Window.partitionBy(_RANGE_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_df = partitioned_df.withColumn(
        "position", weighted_count.over(partition_window)
    ).join(offsets_df, _RANGE_ID_COLUMN)
    return ranked_df.withColumn("position", F.col("position") + F.col("_offset")).drop(
        _RANGE_ID_COLUMN, "_offset"
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, numbered by `position`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the limit in every input
    partition before the shuffle, so no single task receives the whole of a large group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(F.col("position") <= n)
