"""Bloom filters that drop rows by key at scan time, to avoid shuffling rows that have no join match."""

import re
from collections.abc import Sequence
from functools import cache, partial, reduce
from itertools import accumulate
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorbook.sources.files import Folder

# Four keys per 64-bit word give a false-positive rate of about 0.5%.
KEYS_PER_WORD = 4
# Caps a filter at 32 MB. Beyond that capacity, the false-positive rate increases.
MAX_WORDS = 1 << 22


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes, or 0 if it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", setting.lower()).groups()
    return max(int(number), 0) * 1024 ** "bkmgtp".index(unit or "b")


def exceeds_broadcast_threshold(df: DataFrame) -> bool:
    """Check whether `df` is a batch DataFrame whose input files are too large to broadcast. Triggers no Spark job."""
    if df.isStreaming:
        return False
    get_folder = cache(partial(Folder, df.sparkSession))
    threshold = get_broadcast_threshold(df.sparkSession)
    path_parts = (unquote(path).rsplit("/", 1) for path in df.inputFiles())
    return any(
        total_bytes > threshold
        for total_bytes in accumulate(
            get_folder(parent).size(name) for parent, name in path_parts
        )
    )


def build_bloom_filter(keys_df: DataFrame) -> Column:
    """Build a Bloom filter predicate on all columns of `keys_df`. False positives are possible, and types must match."""
    words = np.zeros(min(keys_df.count() // KEYS_PER_WORD + 1, MAX_WORDS), np.int64)
    word_index, mask = _bloom_word_and_mask(keys_df.columns, len(words))
    word_masks = (
        keys_df.groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    # A scalar subquery sends the bitset to the tasks without inlining it in every query plan string.
    bitset_df = keys_df.sparkSession.createDataFrame(
        pa.table({"words": pa.ListArray.from_arrays([0, len(words)], words)})
    )
    return F.get(bitset_df.scalar(), word_index).bitwiseAND(mask) == mask


def should_use_bloom_filter(df: DataFrame, keys_df: DataFrame) -> bool:
    """Check that key types match, so hashes agree, and that `df` is large enough to justify the filter's extra jobs."""
    return set(keys_df.dtypes) <= set(df.dtypes) and exceeds_broadcast_threshold(df)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter a join input when worthwhile. All rows matching `keys_df` are kept; non-matching rows may remain."""
    return (
        df.filter(build_bloom_filter(keys_df))
        if should_use_bloom_filter(df, keys_df)
        else df
    )


def _bloom_word_and_mask(columns: Sequence[str], words: int) -> tuple[Column, Column]:
    """Return a key's word index and the mask of its four bits within that word."""
    key_hash = F.xxhash64(*columns)
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    ]
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    return (F.shiftrightunsigned(key_hash, 24) % words).cast("int"), reduce(
        lambda a, b: a.bitwiseOR(b), bit_masks
    )
