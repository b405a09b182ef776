"""Tests for the helpers shared by all corpus operators."""

import operator
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from motorbook.llm.batches import (
    flatten_bytes,
    split_words,
    iter_text_chunks,
    rebatch_by_key,
)
from motorbook.llm.corpus import deduplicate_by_id, exclude_documents
from motorbook.llm.expressions import SCAN_BLOCK_SIZE, prefix_scan
from tests.llm.corpora import make_documents_df
from tests.support import assert_same_rows

TEXTS = st.lists(
    st.text(" \t\n\v\f\r\x1c\x85\xa0aé😀", max_size=12), min_size=1, max_size=8
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_splits_words_on_ascii_whitespace(texts):
    sliced = pa.array(["skipped", *texts]).slice(1)
    words = split_words(sliced)
    actual = list(zip(words.rows, words.vocabulary.take(words.ids).to_pylist()))
    assert actual == [
        (row, word.decode())
        for row, text in enumerate(texts)
        for word in text.encode().split()
    ]
    assert flatten_bytes(sliced)[0].tobytes() == "".join(texts).encode()


@given(TEXTS, st.integers(1, 20))
@settings(deadline=None, database=None)
def test_chunks_preserve_rows_and_respect_byte_limit(texts, max_bytes):
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_text_chunks([pa.record_batch({"text": texts})], max_bytes)
    ]
    assert sum(chunks, []) == texts
    assert all(
        len(chunk) == 1 or len("".join(chunk).encode()) <= max_bytes for chunk in chunks
    )


@given(
    st.lists(st.integers(-3, 3), max_size=30).map(sorted),
    st.integers(1, 5),
    st.integers(1, 5),
)
@settings(deadline=None, database=None)
def test_rebatch_by_key_never_splits_groups(keys, batch_rows, block_rows):
    batches = [
        pa.record_batch({"key": keys[start : start + batch_rows]})
        for start in range(0, len(keys), batch_rows)
    ]
    blocks = [
        block["key"].to_pylist() for block in rebatch_by_key(batches, "key", block_rows)
    ]
    assert sum(blocks, []) == keys
    assert all(
        previous[-1] != current[0] for previous, current in zip(blocks, blocks[1:])
    )


@pytest.mark.parametrize(
    ("combine", "expected"), [(operator.add, operator.add), (F.greatest, max)]
)
def test_prefix_scan_accumulates_across_blocks(spark, combine, expected):
    arrays = [
        [n * 7 % 1000 for n in range(size)]
        for size in (0, 1, SCAN_BLOCK_SIZE, SCAN_BLOCK_SIZE + 1, 3 * SCAN_BLOCK_SIZE)
    ]
    result_df = spark.createDataFrame(pa.table({"values": arrays})).select(
        "values", prefix_scan(F.col("values"), combine)
    )
    assert all(
        actual == list(accumulate(values, expected))
        for values, actual in result_df.collect()
    )


def test_deduplication_and_exclusion_handle_duplicate_and_null_ids(spark):
    rows = [(1, "a"), (1, "b"), (1, "b"), (1, None), (2, None), (None, "c")]
    docs_df = make_documents_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    assert deduplicate_by_id(docs_df).columns == docs_df.columns
    assert_same_rows(
        deduplicate_by_id(docs_df).select("doc_id", "text"), [(1, "b"), (2, None)]
    )
    assert_same_rows(
        exclude_documents(docs_df, docs_df.filter("text = 'a'")),
        docs_df.filter("doc_id = 2"),
    )
