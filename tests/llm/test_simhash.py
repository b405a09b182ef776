"""Test SimHash fingerprinting and clustering against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from motorbook.llm import simhash
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_doc_id, make_documents_df, prose
from tests.support import assert_same_rows

ALL_BITS = (1 << 64) - 1


def to_signed_int64(values: list[int]) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def flip_random_bits(value: int, count: int, rng: random.Random) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), count))


def make_same_cell_fingerprint(code: int) -> int:
    """Build a fingerprint with one bit set per segment. Codes at Hamming distance n give fingerprints at distance 2n."""
    return sum(1 << 2 * segment + (code >> segment & 1) for segment in range(32))


def brute_force_classes(fingerprints: list[int], max_distance: int) -> list[int]:
    labels = list(range(len(fingerprints)))
    for left, right in combinations(labels.copy(), 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) & ALL_BITS
        ).bit_count() <= max_distance and labels[left] != labels[right]:
            low, high = sorted([labels[left], labels[right]])
            labels = [low if label == high else label for label in labels]
    return labels


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b\tC",
        "a b c d",
        "É b c d e",
        "a\xa0b c d e f",
        prose(1, 70_000),
    ]
    shingles = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingles.append(
            [
                b" ".join(words[start : start + 4])
                for start in range(max(len(words) - 3, bool(words)))
            ]
        )
    df = spark.createDataFrame(
        pa.table({"doc_id": range(len(texts)), "shingles": shingles})
    )
    expected = {
        doc_id: sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
        for doc_id, hashes in df.select(
            "doc_id", F.transform("shingles", lambda shingle: F.xxhash64(shingle))
        ).collect()
    }
    actual = simhash.compute_fingerprints(make_documents_df(spark, texts)).collect()
    assert {doc_id: value & ALL_BITS for doc_id, value in actual} == expected


def test_embedding_hamming_distance_equals_manhattan_distance_of_popcounts(spark):
    rng = random.Random(2)
    fingerprints = [0, ALL_BITS, *[rng.getrandbits(64) for _ in range(30)]]
    df = spark.createDataFrame(pa.table({"bits": to_signed_int64(fingerprints)}))
    embedded = df.select("bits", simhash.popcount_embedding(F.col("bits"))).collect()
    for (left, left_embedding), (right, right_embedding) in combinations(embedded, 2):
        manhattan = sum(
            abs((left >> shift & 3).bit_count() - (right >> shift & 3).bit_count())
            for shift in range(0, 64, 2)
        )
        assert (
            ((left_embedding ^ right_embedding) & ALL_BITS).bit_count()
            == manhattan
            <= ((left ^ right) & ALL_BITS).bit_count()
        )


@pytest.mark.parametrize("points", [10, 10**6, 10**9])
def test_any_four_segments_are_excluded_by_at_least_one_grid_mask(points):
    masks = simhash.grid_masks(points, 4)
    for segments in combinations(range(0, 64, 2), 4):
        changed_bits = sum(3 << shift for shift in segments)
        assert any(not mask & changed_bits for mask in masks)


@pytest.mark.parametrize(
    ("max_distance", "cell_points"), [(4, 4096), (4, 8), (0, 4096), (7, 30)]
)
def test_clustering_matches_brute_force_on_chains_and_dense_clusters(
    spark, max_distance, cell_points
):
    rng = random.Random(3)
    fingerprints = [0, 0, ALL_BITS, rng.getrandbits(64)]
    for _ in range(150):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([3, 4, 4, 4, 4, 5, 8]), rng)
        )
    fingerprints += [
        flip_random_bits(fingerprints[3], rng.randint(0, 6), rng) for _ in range(300)
    ]
    rng.shuffle(fingerprints)
    df = spark.createDataFrame(
        pa.table(
            {
                "doc_id": range(len(fingerprints)),
                "fingerprint": to_signed_int64(fingerprints),
            }
        )
    )
    actual = simhash.cluster_fingerprints(df, max_distance, cell_points).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        actual, list(enumerate(brute_force_classes(fingerprints, max_distance)))
    )


def test_links_outliers_in_oversized_cell_to_their_only_neighbours(spark):
    rng = random.Random(4)
    main_cluster = range(256)
    second_cluster = [0xFFFF0000 | code for code in range(128)]
    border_points = [rng.choice(main_cluster) | 3 << shift for shift in range(8, 32, 2)]
    pairs = [
        code ^ flip_mask
        for code in [rng.getrandbits(32) for _ in range(60)]
        for flip_mask in (0, rng.choice([3, 7]))
    ]
    fingerprints = [
        make_same_cell_fingerprint(code)
        for code in [*main_cluster, *second_cluster, *border_points, *pairs]
    ]
    rng.shuffle(fingerprints)
    df = spark.createDataFrame(
        pa.table(
            {
                "doc_id": range(len(fingerprints)),
                "fingerprint": to_signed_int64(fingerprints),
            }
        )
    )
    actual = simhash.cluster_fingerprints(df, 4, cell_points=16).select(
        "doc_id", "component_id"
    )
    assert_same_rows(actual, list(enumerate(brute_force_classes(fingerprints, 4))))


def test_dense_cluster_avoids_all_pairs_partition_comparison(spark, monkeypatch):
    original_links = simhash._links
    shuffled_row_counts = []

    def links_spy(partitioned_df, max_distance):
        shuffled_row_counts.append(partitioned_df.count())
        return original_links(partitioned_df, max_distance)

    monkeypatch.setattr(simhash, "_links", links_spy)
    fingerprints = [make_same_cell_fingerprint(code) for code in range(2048)]
    df = spark.createDataFrame(
        pa.table(
            {
                "doc_id": range(len(fingerprints)),
                "fingerprint": to_signed_int64(fingerprints),
            }
        )
    )
    assert_same_rows(
        simhash.cluster_fingerprints(df, 4, cell_points=64)
        .groupBy("component_id")
        .count(),
        [(0, 2048)],
    )
    assert sum(shuffled_row_counts) == 2 * len(fingerprints) * len(
        simhash.grid_masks(len(fingerprints), 4)
    )


def test_dense_tile_emits_fewer_edges_than_nodes():
    fingerprints = to_signed_int64(
        [(1 << left) | (1 << right) for left, right in combinations(range(0, 64, 2), 2)]
    )
    tile = pa.record_batch(
        {
            "node": np.arange(496),
            "fingerprint": fingerprints,
            "embedding": fingerprints,
            "tile": [0] * 496,
        }
    )
    assert (
        sum(batch.num_rows for batch in simhash._find_spanning_edges([tile], 4)) == 495
    )


def test_deduplication_keeps_one_document_per_cluster(spark):
    page = prose("page", 3000)
    texts = [
        prose("other"),
        page,
        page.replace("the", "THE"),
        page + " end",
        None,
        "",
        " ",
    ]
    docs = make_documents_df(
        spark,
        [*texts, {"doc_id": 0, "text": texts[0]}, {"doc_id": None, "text": "unnamed"}],
    )
    component_ids = {
        doc_id: row["component_id"]
        for doc_id, row in index_by_doc_id(
            simhash.cluster_near_duplicates(docs)
        ).items()
    }
    assert component_ids == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4}
    assert_same_rows(
        simhash.drop_near_duplicates(docs),
        docs.filter("doc_id IN (0, 1, 4)").distinct(),
    )
    assert simhash.cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()
