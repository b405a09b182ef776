"""Cluster near-duplicates using 64-bit SimHash fingerprints (Charikar, 2002) and a popcount embedding.

A fingerprint is split into segments, and its *embedding* is the number of set bits in each. Flipping one bit changes
one count by one, so the Manhattan distance between embeddings never exceeds the Hamming distance between fingerprints.

The range join groups the coordinates into blocks. Points within distance r differ in at most r blocks, so they share
a cell in one of the grids that each omit r blocks. Pairs within a cell are filtered by Manhattan distance and then
verified by Hamming distance. No task emits more edges than it has input points.

A skewed cell, such as one caused by a large group of near-duplicates, is split into partitions. Comparing each
partition with just two others connects most of its points into one component. Only the outliers (points outside that
component) then need to be compared with the rest of the cell.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorbook.llm.batches import (
    concat_ranges,
    find_run_starts,
    iter_text_chunks,
    rebatch_by_key,
)
from motorbook.llm.corpus import (
    deduplicate_by_id,
    store,
    select_texts,
    exclude_documents,
)
from motorbook.operators.components import connected_components
from motorbook.operators.joins import skew_join

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
HASH_SEED = 42
SEGMENT_BITS = 2
SEGMENTS = 64 // SEGMENT_BITS
MAX_POINTS_PER_CELL = 4096

# Shuffling one point costs about as much as this many comparisons.
_POINT_COST = 300
_SHINGLE_BATCH_SIZE = 1 << 16
_BLOCK_POINTS = 50_000


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id` and the SimHash `fingerprint` (a long) for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 of more than half
    the shingles, including duplicates. A text with too few words is one shingle; one with no words has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            packed = b"".join(
                _compute_simhash(text, shingle_words)
                for text in chunk["text"].cast(pa.binary()).to_pylist()
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "fingerprint": np.frombuffer(packed, np.int64),
                }
            )

    return select_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Null and empty texts have
    fingerprint 0, which is treated like any other. Null and duplicate ids are resolved by `deduplicate_by_id`, other
    columns are ignored, texts are never truncated, and empty input gives an empty result.
    """
    return cluster_fingerprints(
        store(compute_fingerprints(deduplicate_by_id(docs), shingle_words)),
        max_distance,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each `cluster_near_duplicates` cluster, preserving all columns."""
    docs = deduplicate_by_id(docs)
    clusters = cluster_fingerprints(
        store(compute_fingerprints(docs, shingle_words)), max_distance
    )
    return exclude_documents(
        docs, clusters.filter(F.col("doc_id") != F.col("component_id"))
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_points: int = MAX_POINTS_PER_CELL
) -> DataFrame:
    """Add `component_id` to rows of `doc_id` and `fingerprint`. Fingerprints are deduplicated before the range join."""
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"The bit distance must be from 0 to {SEGMENTS - 1}.")
    points = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    points = store(
        points.withColumn("embedding", popcount_embedding(F.col("fingerprint")))
    )
    grid_points = _assign_grid_cells(points, grid_masks(points.count(), max_distance))
    roots = points.join(
        _find_components(grid_points, max_distance, cell_points), "node", "left"
    )
    clusters = roots.select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return skew_join(fingerprints, clusters, ["fingerprint"])


def popcount_embedding(fingerprint: Column) -> Column:
    """Replace each segment with its popcount, encoded in unary.

    In this encoding, the Manhattan distance between two embeddings equals their Hamming distance.
    """

    def unary_count(shift: int) -> Column:
        count = F.bit_count(
            F.shiftrightunsigned(fingerprint, shift).bitwiseAND((1 << SEGMENT_BITS) - 1)
        )
        return F.shiftleft(
            F.call_function("shiftleft", F.lit(1).cast("long"), count) - 1, shift
        )

    return reduce(
        lambda left, right: left.bitwiseOR(right),
        map(unary_count, range(0, 64, SEGMENT_BITS)),
    )


def grid_masks(num_points: int, max_distance: int) -> list[int]:
    """Return one mask per grid, selecting the embedding bits that form the cell key.

    Any valid block count finds every edge. More blocks mean more grids with sparser cells, so the cheapest block
    count grows with `num_points`.
    """
    collision_prob = comb(2 * SEGMENT_BITS, SEGMENT_BITS) / 4**SEGMENT_BITS

    def estimate_cost(num_blocks: int) -> float:
        neighbours = num_points * collision_prob ** (
            SEGMENTS * (num_blocks - max_distance) / num_blocks
        )
        return comb(num_blocks, max_distance) * (_POINT_COST + neighbours / 2)

    best_num_blocks = min(range(max_distance + 1, SEGMENTS + 1), key=estimate_cost)
    segment_masks = [
        ((1 << SEGMENT_BITS) - 1) << shift for shift in range(0, 64, SEGMENT_BITS)
    ]
    block_masks = [
        sum(segment_masks[i::best_num_blocks]) for i in range(best_num_blocks)
    ]
    masks = [
        sum(subset)
        for subset in combinations(block_masks, best_num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_grid_cells(points: DataFrame, masks: list[int]) -> DataFrame:
    cell_keys = F.posexplode(
        F.array(
            *[F.col("embedding").bitwiseAND(F.lit(mask).cast("long")) for mask in masks]
        )
    )
    grid_points = points.select("*", cell_keys.alias("grid", "corner"))
    return grid_points.select(
        *points.columns, F.xxhash64("grid", "corner").alias("cell")
    )


def _find_components(
    grid_points: DataFrame, max_distance: int, cell_points: int
) -> DataFrame:
    """Map each linked `node` to its component's `root`. A pair within a cell is skipped only if already connected."""
    partition_counts = grid_points.groupBy("cell").agg(
        F.ceil(F.count("*") / cell_points).alias("parts")
    )
    skewed_cells = store(partition_counts.filter(F.col("parts") > 1))
    components = connected_components(
        _links(
            _pair_adjacent_partitions(skew_join(grid_points, skewed_cells, ["cell"])),
            max_distance,
        )
    )
    # In a ring of up to three partitions, all pairs have already been compared.
    unresolved_cells = skewed_cells.filter(F.col("parts") > 3)
    if unresolved_cells.isEmpty():
        return components
    skewed_points = store(
        skew_join(grid_points, unresolved_cells, ["cell"], "left_semi").join(
            components, "node", "left"
        )
    )
    return connected_components(
        components.unionByName(
            _links(_split_skewed_cells(skewed_points, cell_points), max_distance)
        )
    )


def _pair_adjacent_partitions(grid_points: DataFrame) -> DataFrame:
    """Hash each point to a partition (`part`) of its cell and emit a row per ring-adjacent partition (`partner`)."""
    num_parts = F.coalesce("parts", F.lit(1))
    steps = F.when(num_parts > 2, F.lit([-1, 1])).otherwise(F.lit([1]))
    partitioned = grid_points.select(
        "*",
        F.pmod(F.xxhash64("cell", "node"), num_parts).alias("part"),
        F.explode(steps).alias("step"),
    )
    return partitioned.withColumn(
        "partner", F.pmod(F.col("part") + F.col("step"), num_parts)
    )


def _split_skewed_cells(skewed_points: DataFrame, cell_points: int) -> DataFrame:
    """Partition each cell's largest component (the core) and its outliers separately.

    All partitions are paired with each other, except when both belong to the core.
    """
    root = F.coalesce("root", "node")
    component_sizes = skewed_points.groupBy("cell", root.alias("root")).count()
    cell_stats = component_sizes.groupBy("cell").agg(
        F.max(F.struct("count", "root"))["root"].alias("core"),
        F.ceil(F.max("count") / cell_points).alias("core_parts"),
        F.ceil((F.sum("count") - F.max("count")) / cell_points).alias("stray_parts"),
    )
    in_core = root == F.col("core")
    node_hash = F.xxhash64("node")
    num_outlier_parts = F.col("stray_parts")
    part = F.when(
        in_core, num_outlier_parts + F.pmod(node_hash, "core_parts")
    ).otherwise(F.pmod(node_hash, num_outlier_parts))
    num_partners = F.when(in_core, num_outlier_parts).otherwise(
        num_outlier_parts + F.col("core_parts")
    )
    with_outliers = skew_join(
        skewed_points, cell_stats.filter(num_outlier_parts > 0), ["cell"], "inner"
    )
    return with_outliers.select(
        "*",
        part.alias("part"),
        F.explode(F.sequence(F.lit(0), num_partners - 1)).alias("partner"),
    )


def _links(parted: DataFrame, max_distance: int) -> DataFrame:
    """Find the spanning edges of each *tile*: two paired partitions of a cell, or one partition paired with itself."""
    tile = F.xxhash64("cell", F.least("part", "partner"), F.greatest("part", "partner"))
    return (
        parted.select("node", "fingerprint", "embedding", tile.alias("tile"))
        .repartition("tile")
        # A tile's spanning edges depend on row order, so sort by node to keep task retries deterministic.
        .sortWithinPartitions("tile", "node")
        .mapInArrow(
            partial(_find_spanning_edges, max_distance=max_distance),
            "node long, root long",
        )
    )


def _find_spanning_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare the points within each tile and yield only enough edges to preserve connectivity."""
    for block in rebatch_by_key(batches, "tile", _BLOCK_POINTS):
        starts = find_run_starts(block["tile"].to_numpy())
        sizes = np.diff(starts, append=block.num_rows)
        # Sort tiles by descending size, so those with points `gap` apart always form a prefix of the block.
        tile_order = np.argsort(-sizes, kind="stable")
        row_order = concat_ranges(starts[tile_order], sizes[tile_order])
        nodes = block["node"].to_numpy()[row_order]
        fingerprints, embeddings = (
            block[name].to_numpy().view(np.uint64)[row_order]
            for name in ("fingerprint", "embedding")
        )
        rows_in_larger_tiles = block.num_rows - np.cumsum(
            np.bincount(sizes, sizes)
        ).astype(np.int64)

        parent = np.arange(block.num_rows)
        for gap, end in enumerate(rows_in_larger_tiles[1:-1], 1):
            candidates = np.flatnonzero(
                np.bitwise_count(embeddings[: end - gap] ^ embeddings[gap:end])
                <= max_distance
            )
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + gap]
                )
                <= max_distance
            ]
            parent = _union_components(parent, matches, matches + gap)
        non_roots = np.flatnonzero(parent != np.arange(block.num_rows))
        yield pa.record_batch(
            {"node": nodes[non_roots], "root": nodes[parent[non_roots]]}
        )


def _union_components(
    parent: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (parent[left] != parent[right]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[left], parent[right]),
            np.minimum(parent[left], parent[right]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, zip(*shifted_words)),
            repeat(HASH_SEED),
        ),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
