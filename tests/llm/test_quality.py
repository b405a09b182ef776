"""Test the co-trained classifier on held-out data and the quality rules against a Python reference. Junk text is synthetic."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from motorbook.llm import quality_classifier as classifier
from motorbook.llm.corpus import read_table, store
from motorbook.llm.quality_rules import (
    jensen_shannon_distance,
    evaluate_documents,
    build_language_profiles,
)
from tests.llm.corpora import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_documents_df,
    junk,
    prose,
)
from tests.support import assert_same_rows, data_dir


def make_labels_df(spark, pairs):
    schema = pa.schema({"doc_id": "int64", "quality": "int32", "label": "string"})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, pair)) for pair in pairs], schema)
    )


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(spark):
    docs, labels = (
        read_table(spark, data_dir("sf0.01"), name) for name in ("documents", "labels")
    )
    is_train = F.col("doc_id") % 2 == 0
    held_out = (
        classifier.score_quality(docs, labels.where(is_train))
        .join(labels.where(~is_train), "doc_id")
        .toPandas()
    )
    assert (held_out.kept == held_out.quality).mean() >= 0.97
    assert ((held_out.quality_score - held_out.quality) ** 2).mean() <= 0.02


def test_content_model_learns_unlabelled_junk_type_from_metadata_pseudo_labels(spark):
    """Only all-caps junk is labelled negative. Its source also emits symbol junk, which must be detected from any source."""
    rows = [{"text": prose(i), "source": "library"} for i in range(150)]
    rows += [{"text": junk(3 * i + (i >= 40)), "source": "farm"} for i in range(150)]
    labels = make_labels_df(
        spark, [*[(i, 1) for i in range(40)], *[(150 + i, 0) for i in range(40)]]
    )
    train_views = store(
        classifier.build_feature_views(make_documents_df(spark, rows), ["source"])
    )
    held_out_views = classifier.build_feature_views(
        make_documents_df(spark, map(junk, range(2701, 2760, 3))), ["source"]
    )

    def compute_max_content_score(rounds: int) -> float:
        model = classifier.co_train(
            train_views,
            labels,
            classifier.CoTrainingConfig(rounds=rounds, growth=60, confidence=0.8),
        )
        assert (
            (model.taught["content"] > 0)
            == (model.taught["metadata"] > 0)
            == (rounds > 0)
        )
        return (
            classifier.classify(held_out_views, model)
            .agg(F.max("content_score"))
            .first()[0]
        )

    assert (
        compute_max_content_score(rounds=3) < 0.5 < compute_max_content_score(rounds=0)
    )


def test_handles_edge_case_documents_and_labels_with_capped_training_sample(spark):
    texts = [junk(i) if i % 4 == 0 else prose(i) for i in range(120)]
    edge_cases = [
        *EDGE_CASE_TEXTS,
        {"text": prose(1, 50_000), "lang": None, "source": None, "n_chars": None},
    ]
    docs = make_documents_df(
        spark,
        [
            *texts,
            *edge_cases,
            {"doc_id": 1, "text": texts[1]},
            {"doc_id": None, "text": texts[2]},
        ],
    )
    valid_labels = [(i, int(i % 4 > 0)) for i in range(100)]
    labels = make_labels_df(
        spark, [*valid_labels, (1, 1), (2, 0), (3, None), (None, 0), (999, 0)]
    )
    config = classifier.CoTrainingConfig(max_labelled=80, rounds=1)
    scores = classifier.score_quality(docs, labels, config).toPandas()
    assert len(scores) == docs.count() and scores.quality_score.between(0, 1).all()
    regular_scores = scores[scores.doc_id < 120]
    assert (regular_scores.kept == (regular_scores.doc_id % 4 > 0)).all()


@pytest.mark.parametrize(
    ("given", "score"),
    [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0), (1, None)], 1 / 3)],
)
def test_falls_back_to_smoothed_mean_with_too_few_labels(spark, given, score):
    scores = classifier.score_quality(
        make_documents_df(spark, ["a", None]), make_labels_df(spark, given)
    )
    assert_same_rows(
        scores.select("kept", "quality_score"), [(score >= 0.5, score)] * 2
    )


def compute_expected_metrics(text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    duplicates = {trigram for trigram, count in Counter(trigrams).items() if count > 1}
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram in duplicates
            for offset in range(3)
        }
    )
    n_chars, n_symbols = len(b"".join(words).decode()), sum(
        byte in b"#*$%&|<>" for byte in data
    )
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_base_metrics_match_python_reference(spark):
    unique_words = [f"w{i}" for i in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n\n \na b\n \na b\r\nA b",
        "a a a a",
        "a b c",
        "a b c",
        "<é>|#\xa0&",
        prose(1, 50_000),
    ]
    texts += map(
        " ".join,
        [
            unique_words[:49],
            unique_words[:50],
            unique_words[:45] + unique_words[:15],
            unique_words[:44] + unique_words[:16],
        ],
    )
    rows = [
        *texts,
        {"doc_id": 3, "text": "twice"},
        {"doc_id": None, "text": "unnamed", "lang": None},
    ]
    actual = evaluate_documents(make_documents_df(spark, rows))
    expected = [
        (doc_id, *compute_expected_metrics(text))
        for doc_id, text in [*enumerate(texts), (3, "twice"), (None, "unnamed")]
    ]
    assert_same_rows(actual.select(actual.columns[:7]), expected)


def test_jensen_shannon_distance_is_zero_for_equal_and_one_for_disjoint_distributions():
    distances = jensen_shannon_distance(
        np.array([[3, 3, 0], [0, 0, 9], [4, 0, 0], [0, 0, 0]]), np.array([1.0, 1, 0])
    )
    assert distances == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)), math.nan], nan_ok=True
    )


def test_documents_are_compared_to_their_language_profile(spark):
    corpus = [
        {"text": prose(i, 300, lang), "lang": lang}
        for lang in COMMON_WORDS
        for i in range(30)
    ]
    profiles = build_language_profiles(
        make_documents_df(spark, [*corpus, *map(junk, range(9))])
    )
    words_by_lang = {row["lang"]: row["words"] for row in profiles.collect()}
    assert words_by_lang[None] is None and all(
        set(words) <= set(words_by_lang[lang]) for lang, words in COMMON_WORDS.items()
    )

    cases = [
        (prose("new", 2000), "en", True),
        (prose("short", 50), "en", True),
        (prose("new", 2000, "de"), "de", True),
        (prose("new", 2000, "de"), "en", False),
        (prose("new", 2000, "de"), "rare", True),
        (prose("new", 2000), None, True),
        (prose("new", 49), "en", False),
        *[
            (junk(kind), lang, False)
            for kind in range(3)
            for lang in ("en", "rare", None)
        ],
    ]
    docs = make_documents_df(
        spark, [{"text": text, "lang": lang} for text, lang, _ in cases]
    )
    actual = index_by_doc_id(evaluate_documents(docs, references=profiles))
    assert [actual[doc_id]["kept"] for doc_id in range(len(cases))] == [
        should_keep for *_, should_keep in cases
    ]
    assert (
        actual[3]["word_distance"] > 0.3 > actual[3]["character_distance"]
        and actual[4]["word_distance"] is None
    )


def test_rejects_short_menus_word_lists_and_wrong_language_texts(spark):
    profiles = build_language_profiles(
        make_documents_df(spark, [prose(i, 300) for i in range(30)])
    )
    # The menus and word lists are synthetic.
    rare_words = [
        word
        for word in prose("menu", 400).split()
        if word.isalpha() and word not in COMMON_WORDS["en"]
    ]
    cases = {}
    for length in (50, 60, 80, 100, 120, 140):
        rejected_texts = (
            " | ".join(rare_words[: length // 2 + 1]),
            " ".join(rare_words[:length]),
            prose(length, length, "de"),
        )
        cases |= dict.fromkeys(rejected_texts, False) | {prose(length, length): True}
    actual = evaluate_documents(make_documents_df(spark, cases), references=profiles)
    expected = [
        (doc_id, False, should_keep)
        for doc_id, should_keep in enumerate(cases.values())
    ]
    assert_same_rows(actual.select("doc_id", "base_failed", "kept"), expected)


def test_empty_tables_return_empty_results(spark):
    assert evaluate_documents(make_documents_df(spark, [])).isEmpty()
    assert classifier.score_quality(
        make_documents_df(spark, []), make_labels_df(spark, [(0, 1)])
    ).isEmpty()
