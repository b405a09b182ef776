"""Deduplicate exact substrings across a corpus using suffix sorting, keeping the first occurrence.

A suffix array over the whole corpus is too large for one task, so suffixes are partitioned by content:

1. A *window* is the first `length` bytes of a suffix. Its *anchor* (minimizer) is the minimum hash of its short
   substrings, so equal windows have equal anchors. Adjacent windows usually share an anchor and are shuffled as one
   *segment* of text.
2. A segment with a unique anchor cannot contain a duplicate and is filtered out. The rest are bucketed by anchor
   (the `lane` column). An anchor with many segments is salted across enough buckets to keep each one small.
3. Tasks sort the suffixes of a few buckets at a time (see `suffix_array`). Adjacent suffixes whose common prefix
   covers a whole window are matches, and all but the earliest occurrence are duplicates.
4. For salted anchors, a final aggregation deduplicates the first occurrences across buckets.

Hashes only determine where bytes are compared, so the result is exact.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorbook.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    iter_text_chunks,
    rebatch_by_key,
)
from motorbook.llm.corpus import (
    deduplicate_by_id,
    store,
    materialize_and_clean_up,
    select_texts,
)
from motorbook.llm.expressions import let
from motorbook.llm.suffix_array import (
    TERMINATOR,
    compute_lcp_array,
    extract_prefixes,
    sort_suffixes,
)
from motorbook.operators.joins import skew_join

MIN_DUPLICATE_BYTES = 100
SEGMENTS_PER_BUCKET = 1000

# Batch sizes within a task, chosen to fit the CPU cache. They don't affect the result.
_WINDOWS_PER_SLICE = 1 << 16
_SEGMENTS_PER_BLOCK = 2000
_WINDOWS_PER_SEGMENT = 256

_MAX_ANCHOR_BYTES = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = MIN_DUPLICATE_BYTES,
    lane_segments: int = SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by document id and then by offset. Matches may overlap, never cross documents, and are
    evaluated against the original input. The result has one row per document: `doc_id`, `n_bytes`, the maximal
    `removed` byte ranges (start, stop), and the `kept` bytes. Removal may split a multi-byte character.

    Nothing is removed from null, empty or short texts. Null and duplicate ids are resolved by `deduplicate_by_id`,
    other columns are ignored, and empty input gives an empty result. A task's memory is bounded by its longest text.
    """
    if length < 1:
        raise ValueError("A repeat must be at least one byte long.")
    texts = deduplicate_by_id(select_texts(docs)).withColumn(
        "text", F.col("text").cast("binary")
    )
    candidates = materialize_and_clean_up(
        partial(_find_candidate_segments, texts, length, lane_segments)
    )
    bucket_results = store(
        _extract_segments(texts, candidates, length)
        .repartition("lane")
        .sortWithinPartitions("lane")
        .mapInArrow(
            partial(_find_duplicates_in_buckets, length=length),
            "doc_id long, start int, stop int, window binary",
        )
    )
    duplicates = bucket_results.filter(F.isnull("window")).unionByName(
        _find_cross_bucket_duplicates(bucket_results)
    )
    spans_by_doc = duplicates.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("repeats")
    )
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary",
    )


def _find_candidate_segments(
    texts: DataFrame, length: int, lane_segments: int
) -> DataFrame:
    """Return the position and bucket of each segment with a repeated anchor, without shuffling any text."""
    schema = "anchor long, doc_id long, start int, windows int, occurrences int"
    segments = store(texts.mapInArrow(partial(_find_segments, length=length), schema))
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"))
        .filter(F.col("total") > 1)
    )
    num_buckets = F.ceil(F.col("total") / lane_segments)
    bucket = F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id", "start"), num_buckets))
    candidates = skew_join(
        segments.drop("occurrences"), repeated_anchors, ["anchor"], "inner"
    )
    return candidates.select(
        "doc_id",
        "start",
        "windows",
        bucket.alias("lane"),
        (num_buckets > 1).alias("shared"),
    )


def _extract_segments(
    texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    def with_bytes(text: Column, segment: Column) -> Column:
        content = F.substring(
            text, segment["start"] + 1, segment["windows"] + (length - 1)
        )
        return segment.withField("text", F.concat(content, F.lit(TERMINATOR)))

    locations = F.collect_list(F.struct("start", "windows", "lane", "shared")).alias(
        "segments"
    )
    segments = let(
        F.col("text"),
        lambda text: F.transform("segments", lambda segment: with_bytes(text, segment)),
    )
    return texts.join(candidates.groupBy("doc_id").agg(locations), "doc_id").select(
        "doc_id", F.inline(segments)
    )


def _find_cross_bucket_duplicates(bucket_results: DataFrame) -> DataFrame:
    first_occurrences = bucket_results.filter(F.col("window").isNotNull())
    position = F.struct("doc_id", "start")
    earliest = first_occurrences.groupBy("window").agg(
        F.min(position).alias("earliest"), F.count("*").alias("lanes")
    )
    matches = skew_join(
        first_occurrences, earliest.filter(F.col("lanes") > 1), ["window"], "inner"
    )
    return matches.filter(position != F.col("earliest")).select(*bucket_results.columns)


def _find_segments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        data, offsets = flatten_bytes(chunk["text"])
        doc_ids = chunk["doc_id"].to_numpy()
        segment_batches = []
        for start in range(0, len(data) - length + 1, _WINDOWS_PER_SLICE):
            data_slice = data[start : start + _WINDOWS_PER_SLICE + length - 1]
            segment_batches.append(
                _find_slice_segments(data_slice, offsets - start, doc_ids, length)
            )
        if segment_batches:
            yield pa.concat_batches(segment_batches)


def _find_slice_segments(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, length: int
) -> pa.RecordBatch:
    """Group a slice's consecutive windows into segments by anchor.

    `occurrences` is 2 if a segment has its anchor at multiple positions and may therefore contain its own duplicates.
    """
    anchor_bytes = min(_MAX_ANCHOR_BYTES, max(1, length // 3))
    hashes = _substring_hashes(data, anchor_bytes)
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_keys = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    min_keys = _sliding_minimum(sort_keys, length - anchor_bytes + 1)

    boundaries = np.concatenate([offsets, offsets - length + 1])
    starts = np.union1d(
        find_run_starts(min_keys),
        boundaries[(boundaries > 0) & (boundaries < len(min_keys))],
    )
    window_counts = np.diff(starts, append=len(min_keys))
    rows = np.searchsorted(offsets, starts, "right") - 1
    within_doc = starts + length <= offsets[rows + 1]
    starts = starts[within_doc]
    window_counts = window_counts[within_doc]
    rows = rows[within_doc]

    anchors = hashes[min_keys[starts] & position_mask]
    run_starts = find_run_starts(anchors, rows, starts // _WINDOWS_PER_SEGMENT)
    columns = {
        "anchor": anchors[run_starts].view(np.int64),
        "doc_id": doc_ids[rows[run_starts]],
        "start": (starts - offsets[rows])[run_starts].astype(np.int32),
        "windows": np.add.reduceat(window_counts, run_starts).astype(np.int32),
        "occurrences": np.diff(run_starts, append=len(starts))
        .clip(max=2)
        .astype(np.int32),
    }
    return pa.record_batch(columns)


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of `size` bytes by repeatedly combining the hashes of two shorter substrings."""
    width = 8 if size >= 8 else 1
    hashes = (
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))
        * _HASH_MULTIPLIER
    )
    while width < size:
        step = min(width, size - width)
        hashes = (
            (hashes[:-step] >> 29 ^ hashes[:-step]) + hashes[step:]
        ) * _HASH_MULTIPLIER
        width += step
    return hashes


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _find_duplicates_in_buckets(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows and, for salted anchors, each window's first occurrence with its bytes."""
    for block in rebatch_by_key(batches, "lane", _SEGMENTS_PER_BLOCK):
        # Sort so that earlier occurrences have lower offsets in the block.
        block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        text, offsets = flatten_bytes(block["text"])
        doc_ids, starts, window_counts = (
            block[name].to_numpy() for name in ("doc_id", "start", "windows")
        )
        positions = concat_ranges(offsets[:-1], window_counts)
        is_duplicate = _has_earlier_occurrence(text, positions, length)
        segment_ids = np.repeat(np.arange(block.num_rows), window_counts)

        run_starts = find_run_starts(segment_ids, is_duplicate)
        duplicate_runs = run_starts[is_duplicate[run_starts]]
        run_lengths = np.diff(run_starts, append=len(positions))[
            is_duplicate[run_starts]
        ]
        first_occurrences = np.flatnonzero(
            np.repeat(block["shared"].to_numpy(zero_copy_only=False), window_counts)
            & ~is_duplicate
        )
        content = to_binary_array(
            extract_prefixes(text, positions[first_occurrences], length),
            np.arange(len(first_occurrences) + 1) * length,
        )
        for indices, count, window in (
            (duplicate_runs, run_lengths, pa.nulls(len(duplicate_runs), pa.binary())),
            (first_occurrences, 1, content),
        ):
            start = positions[indices] + (starts - offsets[:-1])[segment_ids[indices]]
            bounds = {
                "start": start.astype(np.int32),
                "stop": (start + count + length - 1).astype(np.int32),
            }
            yield pa.record_batch(
                {"doc_id": doc_ids[segment_ids[indices]], **bounds, "window": window}
            )


def _has_earlier_occurrence(
    text: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    mask = np.zeros(len(text), bool)
    mask[positions] = True
    suffixes = sort_suffixes(text, mask, length)
    group_starts = np.flatnonzero(compute_lcp_array(text, suffixes, length) < length)
    mask[np.minimum.reduceat(suffixes, group_starts)] = False
    return mask[positions]


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        data, offsets = flatten_bytes(chunk["text"])
        spans = chunk["repeats"].flatten()
        rows = np.repeat(
            np.arange(chunk.num_rows),
            pc.list_value_length(chunk["repeats"]).fill_null(0).to_numpy(),
        )
        # Spans cover disjoint sets of windows, so they never nest and their starts and stops can be sorted separately.
        starts, stops = (
            np.sort(spans.field(name).to_numpy() + offsets[rows])
            for name in ("start", "stop")
        )
        run_starts = find_run_starts(rows, np.cumsum(starts > np.roll(stops, 1)))
        rows, starts, stops = (
            rows[run_starts],
            starts[run_starts],
            np.maximum.reduceat(stops, run_starts),
        )

        interval_lengths = np.diff(
            np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
        )
        retained_bytes = data[
            np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
        ]
        retained_sizes = np.diff(offsets) - np.bincount(
            rows, stops - starts, chunk.num_rows
        ).astype(np.int64)
        removed_spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], stops - offsets[rows]], ["start", "stop"]
        )
        columns = {
            "doc_id": chunk["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(rows, minlength=chunk.num_rows)),
                removed_spans,
            ),
            "kept": to_binary_array(retained_bytes, lengths_to_offsets(retained_sizes)),
        }
        yield pa.record_batch(columns)
