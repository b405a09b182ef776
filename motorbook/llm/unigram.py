"""A corpus-wide word unigram model, used as the baseline for language model scores.

Each text is tokenized into ASCII-lowercased words followed by one end token.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorbook.functions.common import zero_if_null
from motorbook.llm.batches import (
    CHUNK_BYTES,
    TokenizedTexts,
    lengths_to_offsets,
    split_words,
    iter_text_chunks,
)
from motorbook.llm.corpus import store, select_texts
from motorbook.llm.word_pass import WordStep, map_words
from motorbook.operators.joins import skew_join

SMOOTHING = 0.1

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""

# Limits on the broadcast vocabulary's size and word length. Counts for all other words are looked up with a join.
MAX_COMMON_WORDS = 1 << 20
MAX_COMMON_WORD_BYTES = 48

_MAX_BUFFERED_COUNTS = 1_000_000
_SPARK_HASH_SEED = 42


def token_counts(docs: DataFrame) -> DataFrame:
    """Return the `count` of each distinct `token`."""
    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(_count_tokens, "token string, count long")
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def unigram_scores(
    docs: DataFrame, counts: DataFrame, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Score documents against `token_counts`, using additive smoothing and one out-of-vocabulary slot.

    Document ids must be unique. Returns `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens), `train_tokens` (the
    sum of all counts) and `base_score` (the log10 probability). A null or empty text consists of only the end token.
    If `counts` is empty, every score is 0.
    """
    model = UnigramModel(counts, max_common_words)
    return model.finish(store(map_words(docs, model.step)))


class UnigramModel:
    """Two-phase form of `unigram_scores`: `step` scores common words in a corpus pass and `finish` scores the rest."""

    def __init__(self, counts: DataFrame, max_common_words: int = MAX_COMMON_WORDS):
        self._counts = store(counts)
        self._train_tokens, self._distinct, end_count = self._counts.agg(
            zero_if_null(F.sum("count")),
            F.count("*"),
            zero_if_null(F.max(F.when(F.col("token") == END_TOKEN, F.col("count")))),
        ).first()
        common_broadcast = counts.sparkSession.sparkContext.broadcast(
            _collect_common_words(self._counts, max_common_words)
        )
        self.step = WordStep(
            "n_tokens long, n_known long, gain double, rare array<string>",
            lambda: partial(
                _score_common_words, common=common_broadcast.value, end_count=end_count
            ),
        )

    def finish(self, partial_scores: DataFrame) -> DataFrame:
        """Compute final scores by joining the rare words in the materialized output of `step` to their counts."""
        rare_df = skew_join(
            partial_scores.select("doc_id", F.explode("rare").alias("token")),
            self._counts,
            ["token"],
            "inner",
        )
        rare_gain = F.sum(F.log10(F.col("count") / SMOOTHING + 1))
        rare_df = rare_df.groupBy("doc_id").agg(
            F.count("*").alias("rare_known"), rare_gain.alias("rare_gain")
        )
        oov_log_prob = log10(
            SMOOTHING / (self._train_tokens + SMOOTHING * (self._distinct + 1))
        )
        return partial_scores.join(rare_df, "doc_id", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + zero_if_null("rare_known")).alias("n_known"),
            F.lit(self._train_tokens).cast("long").alias("train_tokens"),
            (
                F.col("n_tokens") * oov_log_prob
                + F.col("gain")
                + zero_if_null("rare_gain")
            ).alias("base_score"),
        )


def _collect_common_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` of the most frequent short words, in whole frequency buckets, sorted by `hash`."""
    short_words = counts.filter(F.octet_length("token") <= MAX_COMMON_WORD_BYTES)
    bucket = F.floor(4 * F.log2("count"))
    histogram = sorted(
        short_words.groupBy(bucket.alias("level"))
        .agg(F.count("*").alias("words"))
        .collect(),
        reverse=True,
    )
    cumulative_words = np.cumsum([row["words"] for row in histogram])
    excluded_buckets = [
        row["level"]
        for row, n_words in zip(histogram, cumulative_words)
        if n_words > limit
    ]
    common = short_words.filter(bucket > max(excluded_buckets, default=-1)).withColumn(
        "hash", F.xxhash64("token")
    )
    return common.toArrow().sort_by("hash").combine_chunks()


def _lookup_word_counts(common: pa.Table, words: pa.Array) -> np.ndarray:
    """Return each word's count, or 0 if not found. Search by hash, then compare words to rule out collisions."""
    if not common.num_rows:
        return np.zeros(len(words), np.int64)
    hashes = map(
        xxhash.xxh64_intdigest,
        words.cast(pa.binary()).to_numpy(zero_copy_only=False),
        repeat(_SPARK_HASH_SEED),
    )
    hashes = np.fromiter(hashes, np.uint64).view(np.int64)
    # Search in hash prefix order for CPU cache locality.
    order = np.argsort((hashes >> 48).astype(np.int16), kind="stable")
    indices = np.empty(len(words), np.int64)
    indices[order] = np.searchsorted(common["hash"].to_numpy(), hashes[order])
    candidates = common.take(indices.clip(max=common.num_rows - 1))
    return (
        candidates["count"].to_numpy() * pc.equal(candidates["token"], words).to_numpy()
    )


def _score_common_words(
    words: TokenizedTexts, common: pa.Table, end_count: int
) -> dict:
    """Score each text's common words and list its rare words for a later join.

    A token's gain is its log10 probability minus that of an out-of-vocabulary token.
    """
    counts = _lookup_word_counts(common, words.vocabulary)
    gains = np.bincount(
        words.rows, np.log10(counts / SMOOTHING + 1)[words.ids], len(words.per_text)
    )
    rare_indices = np.flatnonzero((counts == 0)[words.ids])
    n_rare = np.bincount(words.rows[rare_indices], minlength=len(words.per_text))
    return {
        "n_tokens": words.per_text + 1,
        "n_known": words.per_text - n_rare + (end_count > 0),
        "gain": gains + log10(end_count / SMOOTHING + 1),
        "rare": pa.ListArray.from_arrays(
            lengths_to_offsets(n_rare), words.vocabulary.take(words.ids[rare_indices])
        ),
    }


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by("token", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.rename_columns(["token", "count"]).to_batches()

    buffer = []
    for chunk in iter_text_chunks(batches, 2 * CHUNK_BYTES):
        words = split_words(pc.ascii_lower(chunk["text"]))
        tokens = pa.concat_arrays(
            [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
        )
        buffer.append(
            pa.table(
                {
                    "token": tokens,
                    "count": np.append(np.bincount(words.ids), chunk.num_rows),
                }
            )
        )
        if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)
