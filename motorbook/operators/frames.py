"""DataFrame reshaping helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorbook.functions.common import zero_if_null

COPIES_PER_CHUNK = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def quoted(name: str) -> str:
    """Quote a column name as a Spark identifier. Source field names may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def select_named(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.selectExpr(*map(quoted, names))


def fill_zeros(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({column: zero_if_null(column) for column in columns})


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column and block predicate pushdown on it. Use for expensive expressions that are filtered on later.

    The optimizer pushes a filter below a projection by inlining the projected expression at every reference
    in the filter. It can't do so past a generator, so the value is exploded from a single-element array.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def rename_conflicting_columns(
    df: DataFrame, reserved_names: Iterable[str], prefix: str
) -> DataFrame:
    """Add `prefix` to the columns of `df` that collide with `reserved_names`, ignoring case."""
    names = make_unique_names(df.columns, reserved_names, prefix)
    return df if names == df.columns else df.toDF(*names)


def make_unique_names(
    names: Sequence[str], reserved_names: Iterable[str], prefix: str
) -> list[str]:
    """Prefix each name repeatedly until it differs from `reserved_names` and all earlier names, ignoring case."""
    used_names = {name.lower() for name in reserved_names}
    result = []
    for name in names:
        while name.lower() in used_names:
            name = prefix + name
        used_names.add(name.lower())
        result.append(name)
    return result


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row `count_col` times. Large counts are split into chunks and distributed across tasks."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offsets = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(chunk))
    chunks_df = (
        df.filter(F.col(count_col) > 0)
        .withColumn("_offset", F.explode(offsets))
        .repartition(num_partitions)
    )
    chunk_size = F.least(F.col(count_col) - F.col("_offset"), F.lit(chunk)).cast("int")
    return chunks_df.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), chunk_size))
    ).drop(count_col, "_offset", "_copy")
