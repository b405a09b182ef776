"""Test suffix sorting and substring deduplication against brute-force references."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from motorbook.llm import substring_dedup
from motorbook.llm.corpus import select_texts
from motorbook.llm.substring_dedup import remove_duplicate_substrings
from motorbook.llm.suffix_array import TERMINATOR, compute_lcp_array, sort_suffixes
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import assert_same_rows


def brute_force_dedup(texts: dict[int, str | None], length: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(window)
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        rows.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return rows


@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 2, 97, 255]), st.booleans()), max_size=60
    ),
    st.integers(1, 70),
)
@settings(deadline=None, database=None, max_examples=400)
def test_sorts_selected_suffixes_and_computes_lcp_array(flagged_bytes, depth):
    data = bytes(byte for byte, _ in flagged_bytes) + TERMINATOR
    text = np.frombuffer(data, np.uint8)
    suffix_mask = np.array([flag for _, flag in flagged_bytes] + [False, False])
    suffixes = sort_suffixes(text, suffix_mask, depth)
    keys = [data[offset : offset + depth].ljust(depth, b"\0") for offset in suffixes]
    assert sorted(suffixes) == list(np.flatnonzero(suffix_mask)) and keys == sorted(
        keys
    )
    expected_lcp = [len(os.path.commonprefix(pair)) for pair in zip([b"", *keys], keys)]
    assert list(compute_lcp_array(text, suffixes, depth)) == expected_lcp


@pytest.mark.parametrize("lane_segments", [1000, 2])
def test_removes_duplicate_documents_shared_passages_and_periodic_repeats(
    spark, lane_segments
):
    page = prose("page")
    passage = prose("passage", 60)
    texts = [page, page, page.replace("the", "teh", 3)]
    texts += [f"{prose(n, 30)} {passage} {prose(-n, 30)}" for n in range(9)]
    texts += [
        "x" * 99,
        "x" * 99,
        "y" * 100,
        "y" * 101,
        "é" + "z" * 99,
        "©" + "z" * 99,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        page[:60],
        page[60:120],
        prose("long", 30_000) + page + prose("long", 500),
    ]
    texts_by_id = dict(zip(random.Random(1).sample(range(-50, 50), len(texts)), texts))
    docs = make_documents_df(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in texts_by_id.items()],
    )
    assert_same_rows(
        remove_duplicate_substrings(docs, lane_segments=lane_segments),
        brute_force_dedup(texts_by_id, 100),
    )


@pytest.mark.parametrize("length", [1, 9, 26])
def test_custom_min_length_matches_brute_force_on_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("aä", [9, 1], k=rng.randrange(120))) for _ in range(60)
    ]
    assert_same_rows(
        remove_duplicate_substrings(make_documents_df(spark, texts), length, 20),
        brute_force_dedup(dict(enumerate(texts)), length),
    )


def test_line_shared_by_all_documents_does_not_skew_partitions(spark):
    footer = prose("footer", 12)
    docs = select_texts(
        make_documents_df(
            spark, [f"{prose(n, 20)}\n{footer}\n{prose(-n, 20)}" for n in range(1, 600)]
        )
    )
    partition_sizes = (
        substring_dedup._find_candidate_segments(docs, 100, lane_segments=50)
        .groupBy("lane")
        .count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) < 90


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    page = prose("page")
    docs = make_documents_df(
        spark, [{"doc_id": doc_id, "text": page} for doc_id in (None, 1, 1, 2)]
    )
    assert_same_rows(
        remove_duplicate_substrings(docs), brute_force_dedup({1: page, 2: page}, 100)
    )
    assert remove_duplicate_substrings(make_documents_df(spark, [])).isEmpty()
