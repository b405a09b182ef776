"""Test greedy string tiling against a brute-force reference, and contamination detection on synthetic documents."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from motorbook.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
    find_greedy_tiles,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_doc_id, make_documents_df, prose
from tests.support import assert_same_rows

BENCHMARK_WORDS = [f"wörd{number}" for number in range(40)]


def brute_force_tiles(item: list, text: list, min_words: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []
    while True:
        longest_match = (0, 0, 0)
        for item_start, text_start in product(range(len(item)), range(len(text))):
            pairs = list(zip(item[item_start:], text[text_start:]))
            length = next(
                (
                    n
                    for n, (left, right) in enumerate(pairs)
                    if left is None or left != right
                ),
                len(pairs),
            )
            longest_match = (
                (item_start, text_start, length)
                if length > longest_match[2]
                else longest_match
            )
        item_start, text_start, length = longest_match
        if length < min_words:
            return tiles
        item[item_start : item_start + length] = text[
            text_start : text_start + length
        ] = [None] * length
        tiles.append(longest_match)


def make_benchmark_df(spark, *items: tuple[int | None, str | None]):
    schema = pa.schema({"item_id": "int64", "text": "string", "bytes": "string"})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, item)) for item in items], schema)
    )


@given(
    st.lists(st.integers(0, 2), max_size=25),
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 4),
)
@settings(deadline=None, database=None, max_examples=400)
def test_greedy_tiles_match_brute_force(item, text, min_words):
    assert find_greedy_tiles(
        np.array(item), np.array(text), min_words
    ) == brute_force_tiles(item, text, min_words)


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 500])
def test_detects_reordered_reformatted_and_partial_items(spark, block_bytes):
    def join_spans(*spans: tuple[int, int]) -> str:
        return " aside ".join(
            " ".join(BENCHMARK_WORDS[start:stop]) for start, stop in spans
        )

    coverage_by_text = {
        f"{prose(1, 40_000)} {join_spans((0, 40))}": 1.0,
        join_spans((30, 40), (10, 20), (0, 10), (20, 30)): 1.0,
        "“" + ",\n".join(BENCHMARK_WORDS).upper() + "”": 1.0,
        join_spans((5, 25)): 0.5,
        join_spans((5, 24)): 0.0,
        join_spans((0, 10), (0, 10), (0, 10)): 0.0,
        join_spans(*[(start, start + 3) for start in range(0, 39, 3)]): 0.0,
        " ".join(reversed(BENCHMARK_WORDS)): 0.0,
        prose(2): 0.0,
        **dict.fromkeys(EDGE_CASE_TEXTS, 0.0),
    }
    unrelated_items = [(item_id, prose(f"item {item_id}", 30)) for item_id in range(4)]
    benchmark_df = make_benchmark_df(
        spark,
        *unrelated_items,
        *[(7, " ".join(BENCHMARK_WORDS))] * 2,
        (8, None),
        (9, ""),
        (10, "one"),
    )
    results = index_by_doc_id(
        find_contamination(
            make_documents_df(spark, coverage_by_text),
            benchmark_df,
            block_bytes=block_bytes,
        )
    )
    for doc_id, coverage in enumerate(coverage_by_text.values()):
        actual = [
            results[doc_id][name] for name in ("contaminated", "item_id", "coverage")
        ]
        assert actual == [coverage > 0, 7 if coverage else None, coverage]
    [match] = results[1]["matches"]
    assert [tuple(tile.values()) for tile in match["tiles"]] == [
        (0, 22, 10),
        (10, 11, 10),
        (20, 33, 10),
        (30, 0, 10),
    ]


def test_repetitive_item_coverage_is_limited_by_occurrences_in_document(spark):
    docs_df = make_documents_df(spark, ["tick tock " * count for count in (4, 5, 5000)])
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark, (None, "tick tock " * 10))
    ).drop("item_id", "matches")
    assert_same_rows(result_df, [(0, False, 0.0), (1, True, 0.5), (2, True, 1.0)])


def test_document_containing_full_benchmark_matches_every_item(spark):
    items = [prose(item_id, 30) for item_id in range(2000)]
    [row] = find_contamination(
        make_documents_df(spark, ["\n".join(items)]),
        make_benchmark_df(spark, *enumerate(items)),
    ).collect()
    assert row["matches"] == [
        (1.0, item_id, [(0, 30 * item_id, 30)]) for item_id in reversed(range(2000))
    ]


def test_handles_duplicate_ids_ties_and_empty_inputs(spark):
    leaked_text = " ".join(BENCHMARK_WORDS)
    rows = [(1, leaked_text), (1, "clean"), (2, "clean"), (2, "clean"), (None, "clean")]
    docs_df = make_documents_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    benchmark_df = make_benchmark_df(spark, (3, leaked_text), (4, leaked_text))
    assert_same_rows(
        find_contamination(docs_df, benchmark_df).select("doc_id", "item_id"),
        [(1, 4), (2, None), (None, None)],
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), docs_df.filter("doc_id = 2")
    )
    assert (
        find_contamination(docs_df, make_benchmark_df(spark))
        .filter("NOT contaminated")
        .count()
        == 3
    )
    assert find_contamination(make_documents_df(spark, []), benchmark_df).isEmpty()
