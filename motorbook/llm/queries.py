"""Queries that run the corpus operators with default settings over the full tables in a folder.

The folder contains `documents.parquet`, `labels.parquet` and `benchmark.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorbook.llm import language_model, mixing, secret_scan, unigram
from motorbook.llm.corpus import deduplicate_by_id, read_table, store
from motorbook.llm.decontamination import find_contamination
from motorbook.llm.licences import scan_licences
from motorbook.llm.quality_classifier import score_quality
from motorbook.llm.quality_rules import evaluate_documents
from motorbook.llm.simhash import cluster_near_duplicates
from motorbook.llm.substring_dedup import remove_duplicate_substrings
from motorbook.llm.subwords import Vocabulary, build_tokenize_step
from motorbook.llm.word_pass import map_words


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score from the co-trained classifier and whether it is kept."""
    return score_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the known licences that match all or part of each document."""
    return scan_licences(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end` and counts by kind. Secret values are never included."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *map(count_secrets, secret_scan.PATTERNS),
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the match."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, distances from its language profile and whether it passes the rules."""
    return evaluate_documents(read_table(spark, folder, "documents"))


def language_model_scores(
    spark: SparkSession, folder: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the attention model and a unigram baseline.

    Both models are trained on 90% of the documents. The rest are marked `held_out`, based on a checksum of their ids.
    """
    docs = deduplicate_by_id(read_table(spark, folder, "documents"))
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    vocabulary = Vocabulary.load(rank_file)
    unigram_model = unigram.UnigramModel(
        unigram.token_counts(docs.filter(~is_held_out))
    )
    tokens = store(
        map_words(docs, unigram_model.step, build_tokenize_step(spark, vocabulary))
    )

    baseline = unigram_model.finish(tokens)
    scores = language_model.score(
        tokens, language_model.train(tokens.filter(~is_held_out), vocabulary)
    )
    return baseline.join(scores, "doc_id").select(
        "doc_id",
        is_held_out.alias("held_out"),
        *baseline.columns[1:],
        "score",
        "n_subwords",
        F.pow(10, -F.col("score") / F.col("n_subwords")).alias("perplexity"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return one shuffled epoch with each source weighted by the square root of its size."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.build_mixing_plan(docs))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return substring deduplication statistics for each document and a digest of the remaining text."""
    return remove_duplicate_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
