"""An exact similarity self-join for strings at edit distance 1 or 2, without comparing all pairs in a block.

Two edits leave at least one of a string's three segments intact, so strings are first joined on their segments
(Li et al., "Pass-Join", 2011). That needs few join keys per string, but a frequent segment, such as a common first
name, would pair all strings that share it. Such large blocks are joined instead on every variant with up to two
characters deleted (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007), which needs many keys but
pairs only near-duplicates. Every match is found by one of the two strategies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorbook.operators.joins import skew_join
from motorbook.session import materialize

MAX_EDITS = 2
# Up to this many strings per join key are compared pairwise. Longer strings have far more deletion
# variants, so the threshold is multiplied by ceil(length / MAX_DELETION_KEY_LENGTH).
LARGE_BLOCK_THRESHOLD = 64
MAX_DELETION_KEY_LENGTH = 32


def find_fuzzy_matches(
    df: DataFrame,
    blocking_keys: Sequence[str],
    text_col: str,
    large_block_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return pairs of rows with equal `blocking_keys` whose `text_col` values are at edit distance 1 or 2.

    Rows must be unique on the blocking keys and text, none of which may be null. The result has the two rows as
    structs `a` and `b`, with the text that sorts first in `a`, and their `edit_distance`.
    """
    records_df = materialize(
        df.select(
            F.xxhash64(*blocking_keys, text_col).alias("id"),
            F.xxhash64(*blocking_keys).alias("block"),
            F.col(text_col).alias("text"),
            F.struct(*df.columns).alias("row"),
        )
    )
    keys_df = _substring_join_keys(records_df)
    key_stats_df = keys_df.groupBy("key").agg(
        F.count("*").alias("size"),
        F.bool_or("owns").alias("is_owned"),
        F.min("length").alias("shortest"),
    )
    shared_keys_df = materialize(
        skew_join(
            keys_df,
            key_stats_df.filter(F.col("is_owned") & (F.col("size") > 1)),
            ["key"],
            "inner",
        )
    )

    is_large_block = F.col("size") > large_block_threshold * F.ceil(
        F.col("shortest") / MAX_DELETION_KEY_LENGTH
    )
    large_block_df = records_df.join(
        shared_keys_df.filter(is_large_block), "id", "left_semi"
    )
    candidates_df = (
        _find_candidate_pairs(shared_keys_df.filter(~is_large_block))
        .unionByName(_find_candidate_pairs(_deletion_join_keys(large_block_df)))
        .distinct()
    )

    for side in ("a", "b"):
        lookup_df = records_df.select(
            F.col("id").alias(f"id_{side}"), F.col("row").alias(side)
        )
        candidates_df = skew_join(candidates_df, lookup_df, [f"id_{side}"], "inner")
    a, b = F.col("a"), F.col("b")
    is_ordered = a[text_col] < b[text_col]
    is_same_block = F.struct(*[a[column] for column in blocking_keys]) == F.struct(
        *[b[column] for column in blocking_keys]
    )
    return (
        candidates_df.filter(is_same_block)
        .select(
            F.when(is_ordered, a).otherwise(b).alias("a"),
            F.when(is_ordered, b).otherwise(a).alias("b"),
            F.levenshtein(a[text_col], b[text_col], MAX_EDITS).alias("edit_distance"),
        )
        .filter(F.col("edit_distance") > 0)
    )


def _substring_join_keys(records_df: DataFrame) -> DataFrame:
    """Build join keys from each string's segments, and substrings that could be segments of an equal-length or shorter match."""
    text = F.col("text")
    match_length = F.length(text) - F.col("extra")
    start, end = (
        (match_length * (F.col("third") + step) / 3).cast("int") for step in (0, 1)
    )
    # The first segment is anchored to the start of the string and the last to its end. The middle one is needed
    # only if there is one edit on each side of it, and each of those shifts it by at most one position.
    probes = [
        F.struct(
            F.lit(length_diff).alias("extra"),
            F.lit(segment_index).alias("third"),
            F.lit(shift).alias("shift"),
        )
        for length_diff in range(MAX_EDITS + 1)
        for segment_index, shifts in enumerate(
            ([0], range(length_diff - 1, 2), [length_diff])
        )
        for shift in shifts
    ]
    substring = F.substring(text, start + F.col("shift") + 1, end - start)
    return records_df.select("id", "block", "text", F.inline(F.array(*probes))).select(
        "id",
        F.length(text).alias("length"),
        F.xxhash64("block", match_length, "third", substring).alias("key"),
        ((F.col("extra") == 0) & (F.col("shift") == 0)).alias("owns"),
    )


def _deletion_join_keys(records_df: DataFrame) -> DataFrame:
    """Build join keys from each string with up to two characters deleted. Deleting past the end is a no-op."""

    def delete_char(text: Column, position_col: str) -> Column:
        return F.overlay(text, F.lit(""), F.col(position_col), F.lit(1))

    text = F.col("text")
    variants_df = records_df.withColumn(
        "first", F.explode(F.sequence(F.lit(1), F.length(text) + 1))
    ).withColumn(
        "second",
        F.explode(
            F.sequence(F.col("first"), F.greatest(F.length(text), F.col("first")))
        ),
    )
    key = F.xxhash64("block", delete_char(delete_char(text, "first"), "second"))
    return (
        variants_df.select("id", key.alias("key"))
        .distinct()
        .withColumn("owns", F.lit(True))
    )


def _find_candidate_pairs(keys_df: DataFrame) -> DataFrame:
    """Return pairs of IDs that share a join key, where it is an index key (`owns`) for at least one of them."""
    index_df = keys_df.filter("owns").select("key", F.col("id").alias("owner"))
    pairs_df = keys_df.join(index_df, "key").filter(F.col("id") != F.col("owner"))
    return pairs_df.select(
        F.least("id", "owner").alias("id_a"), F.greatest("id", "owner").alias("id_b")
    )
