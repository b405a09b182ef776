"""Tests for the five pipeline stages and the built-in queries, using a synthetic corpus with injected edge cases."""

import inspect
import zlib
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from motorbook.llm import queries
from motorbook.llm.corpus import store
from motorbook.session import parallel_map
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_documents_df,
    junk,
    prose,
)

QUERY_FUNCTIONS = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
]
BENCHMARK_TEXT = prose("benchmark", 40)
CLEAN_TEXTS = [prose(i, 60 + 10 * i) for i in range(60)]
# Fake credential.
SECRET = "token = 'made-up-value'"
INJECTED_TEXTS = [
    CLEAN_TEXTS[59],
    CLEAN_TEXTS[58].replace(" ", "  ", 5),
    f"{prose('leak')} {BENCHMARK_TEXT}",
    f"{prose('secret')} {SECRET}",
]
EDGE_CASE_ROWS = [
    {"doc_id": 200 + n, "text": text, "lang": None, "source": None}
    for n, text in enumerate(EDGE_CASE_TEXTS)
]
ROWS = [
    *CLEAN_TEXTS,
    *map(junk, range(20)),
    *INJECTED_TEXTS,
    prose("long", 50_000),
    *EDGE_CASE_ROWS,
]


def write_corpus(output_dir: Path, docs: pa.Table) -> str:
    labelled_ids = list(range(10, 75))[: docs.num_rows]
    labels = {
        "doc_id": labelled_ids,
        "quality": [int(doc_id < 60) for doc_id in labelled_ids],
    }
    pq.write_table(docs, output_dir / "documents.parquet")
    pq.write_table(
        pa.table(labels, pa.schema({"doc_id": "int64", "quality": "int32"})),
        output_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}).slice(0, docs.num_rows),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), make_documents_df(spark, ROWS).toArrow()
    )


def test_each_stage_handles_injected_cases_and_preserves_clean_documents(spark, folder):
    docs = make_documents_df(
        spark,
        [
            *ROWS,
            {"doc_id": 5, "text": CLEAN_TEXTS[5]},
            {"doc_id": None, "text": prose("unnamed")},
        ],
    )
    input_dtypes = docs.dtypes
    remaining_ids = set(range(85))
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        dropped_by_stage.append(
            remaining_ids - {row["doc_id"] for row in docs.select("doc_id").collect()}
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [set(range(60, 80)), {80, 81}, {82}, set()]

    retained_docs = index_by_doc_id(docs)
    redacted = INJECTED_TEXTS[3].replace("made-up-value", "[REDACTED]")
    assert (retained_docs[83]["text"], retained_docs[83]["n_chars"]) == (
        redacted,
        len(redacted),
    )
    assert [retained_docs[doc_id]["text"] for doc_id in range(60)] == CLEAN_TEXTS
    mixed = (
        corpus_pipeline.mix(spark, docs, folder)
        .drop("copy", "shuffle_key")
        .toArrow()
        .to_pylist()
    )
    assert len(mixed) > 30 and all(row == retained_docs[row["doc_id"]] for row in mixed)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stage_handles_unfiltered_edge_case_rows(spark, folder, stage):
    docs = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *EDGE_CASE_ROWS, {"doc_id": None, "text": None}]
    )
    assert {row["text"] for row in stage(spark, docs, folder).collect()} - {
        "[REDACTED]"
    } <= set(EDGE_CASE_TEXTS)


def test_builtin_queries_return_results_for_every_document(spark, folder):
    doc_queries = [
        query for query in QUERY_FUNCTIONS if query is not queries.source_mixture
    ]
    results = dict(
        zip(
            doc_queries,
            parallel_map(
                spark, lambda query: index_by_doc_id(query(spark, folder)), doc_queries
            ),
        )
    )
    assert all(len(rows) == len(ROWS) for rows in results.values())

    span = f"assign:{len(INJECTED_TEXTS[3]) - len(SECRET)}:{len(INJECTED_TEXTS[3]) - 1}"
    digest = sha256(span.encode()).hexdigest()
    assert list(results[queries.document_secrets][83].values()) == [
        83,
        1,
        0,
        0,
        digest,
        span,
        0,
    ]
    n_bytes = len(CLEAN_TEXTS[59].encode())
    assert list(results[queries.repeated_passages][80].values()) == [
        80,
        n_bytes,
        n_bytes,
        1,
        sha256().hexdigest(),
    ]
    assert list(results[queries.near_duplicates][201].values()) == [201, "0" * 16, 200]
    for doc_id, row in results[queries.language_model_scores].items():
        assert (
            row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 10 == 0)
            and row["score"] < 0
        )
        assert row["held_out"] or row["n_known"] == row["n_tokens"]


def test_queries_and_pipeline_handle_empty_tables(spark, tmp_path):
    empty_corpus_dir = write_corpus(tmp_path, make_documents_df(spark, []).toArrow())
    assert not any(
        parallel_map(
            spark,
            lambda query: query(spark, empty_corpus_dir).count(),
            [*QUERY_FUNCTIONS, corpus_pipeline.run],
        )
    )
