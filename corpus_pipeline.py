"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing `labels.parquet` and
`benchmark.parquet`. All stages but the last preserve the input columns, including extra ones. Null texts are treated
as empty, texts are never truncated, and every stage accepts an empty table. The three filter stages drop rows with
a null `doc_id`, since their results are keyed by id.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorbook.llm.corpus import read_table, materialize_and_clean_up, text_or_empty
from motorbook.llm.decontamination import drop_contaminated
from motorbook.llm.mixing import mix_sources, build_mixing_plan
from motorbook.llm.quality_classifier import drop_low_quality
from motorbook.llm.secret_scan import redact_secrets
from motorbook.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained classifier, along with any rows that share their id."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of near duplicates, choosing the smallest id."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, along with any rows that share their id."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and adjust `n_chars` by the change in text length. No rows are dropped."""
    text_length = F.length(text_or_empty())
    redacted = redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return redacted.withColumn("n_chars", F.col("n_chars") + text_length)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build one shuffled epoch with `copy` and `shuffle_key`, weighting each source by the square root of its size."""
    return mix_sources(docs, build_mixing_plan(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents.parquet`. Each is written to the shared folder, and the next one reads that."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir))
    return docs
