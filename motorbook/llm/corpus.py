"""Shared helpers for corpus operators: handling of null texts, duplicate and null ids, and intermediate tables."""

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorbook.operators.joins import skew_join
from motorbook.session import configure, materialize, scratch_scope

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{folder}/{name}.parquet")


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure the session, capping Arrow batches at 8 MB rather than just 10,000 rows unless a byte limit is set."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    return configure(spark)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select `doc_id`, `text` with nulls replaced by empty strings, and any extra columns."""
    configure_session(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators that compare documents and so need a unique key.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept. Texts are shuffled only
    if a check of the id column finds duplicates.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    if (
        docs_with_id.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        return docs_with_id
    dedup_window = Window.partitionBy("row.doc_id").orderBy(
        F.desc("row.text"), F.to_json("row")
    )
    ranked = docs_with_id.select(F.struct("*").alias("row")).withColumn(
        "rank", F.row_number().over(dedup_window)
    )
    return ranked.filter(F.col("rank") == 1).select("row.*")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` is null or appears in `rejected`, preserving all columns."""
    packed = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.struct("*").alias("row")
    )
    # Materialize the rejected ids so Spark knows their size and, if small, can broadcast them to avoid shuffling texts.
    return skew_join(
        packed, store(rejected.select("doc_id")), ["doc_id"], "left_anti"
    ).select("row.*")


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared directory and clean up the shuffle files used to compute them."""
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialize(rows)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)


def materialize_and_clean_up(build_result: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the output of `build_result`, then delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(store, build_result())
