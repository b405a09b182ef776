"""Tests for Poisson resampling: the quantile function, source proportions and output order."""

import math
from itertools import accumulate, count, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from motorbook.llm.mixing import mix_sources, build_mixing_plan, poisson_quantile
from tests.llm.corpora import make_documents_df
from tests.support import assert_same_rows, create_isolated_session


def make_skewed_corpus(spark):
    """Build 30,000 equal-sized documents: 10% books, 1% with a null source and the rest web."""
    source = (
        F.when(F.col("id") % 10 == 0, "books")
        .when(F.col("id") % 100 != 1, "web")
        .alias("source")
    )
    return spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("123456789").alias("text"), source
    )


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(probability: float, mean: float) -> int:
        terms = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(terms)) if cdf > probability)

    cases = list(
        product([1e-9, 0.1, 0.5, 0.77, 0.999999], [1e-6, 0.4, 1.0, 7.5, 5000.0])
    )
    df = spark.createDataFrame(pa.table(list(zip(*cases)), ["probability", "mean"]))
    actual = df.withColumn(
        "count", poisson_quantile(F.col("probability"), F.col("mean"))
    )
    assert_same_rows(actual, [(*case, reference_quantile(*case)) for case in cases])


def test_poisson_resampling_matches_source_weights(spark):
    docs = make_skewed_corpus(spark)
    plan = build_mixing_plan(
        docs, {"web": 5, "books": 3, None: 2, "absent": 9}, epochs=2
    )
    expected_plan = [
        ("web", 267_000, 0.5, 300 / 267),
        ("books", 30_000, 0.3, 6.0),
        (None, 3000, 0.2, 40.0),
    ]
    assert_same_rows(plan, expected_plan)
    mixed = mix_sources(docs, plan).toPandas().fillna({"source": "none"})
    proportions = (mixed.source.value_counts() / 60_000).to_dict()
    assert proportions == pytest.approx(
        {"web": 0.5, "books": 0.3, "none": 0.2}, abs=0.01
    )
    copies = (
        mixed[mixed.source == "books"].groupby("doc_id")["copy"].agg(["size", "max"])
    )
    assert (
        copies["size"].var() == pytest.approx(6, rel=0.1)
        and (copies["max"] + 1 == copies["size"]).all()
    )
    assert mixed.shuffle_key.is_monotonic_increasing
    assert (mixed.source[:3000] == "books").mean() == pytest.approx(0.3, abs=0.03)


def test_default_weights_are_proportional_to_sqrt_of_source_size(spark):
    docs = make_documents_df(
        spark,
        [
            {"text": "x" * 899, "source": "web"},
            {"text": "é" * 49 + "x", "source": "books"},
        ],
    )
    assert_same_rows(
        build_mixing_plan(docs),
        [("web", 900, 0.75, 750 / 900), ("books", 100, 0.25, 2.5)],
    )


def test_output_depends_on_seed_but_not_partitioning(spark):
    def collect_mixture(session, **options) -> list:
        docs = make_skewed_corpus(session).where("doc_id < 300")
        return mix_sources(
            docs, build_mixing_plan(docs, {"books": 1, None: 4}), **options
        ).collect()

    baseline = collect_mixture(spark)
    assert {row.source for row in baseline} == {"books", None}
    assert baseline == collect_mixture(
        create_isolated_session(spark, {"spark.sql.shuffle.partitions": "3"}),
        copies_per_task=7,
    )
    assert baseline != collect_mixture(spark, seed=1)


def test_preserves_columns_of_edge_case_rows(spark):
    rows = [
        None,
        "",
        "x" * 1_000_000,
        {"doc_id": None, "text": "a"},
        *[{"doc_id": 9, "text": "b"}] * 2,
    ]
    docs = make_documents_df(spark, rows).withColumns(
        {"copy": F.lit("old"), "shuffle_key": F.lit("old")}
    )
    mixed = mix_sources(docs, build_mixing_plan(docs, epochs=12))
    assert mixed.columns == docs.columns
    assert_same_rows(
        mixed.where("copy = 0").drop("copy", "shuffle_key"),
        docs.drop("copy", "shuffle_key"),
    )


def test_empty_input_or_unmatched_weights_return_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    docs = make_documents_df(spark, ["text"])
    assert mix_sources(empty_df, build_mixing_plan(empty_df)).isEmpty()
    assert mix_sources(docs, build_mixing_plan(docs, {"absent": 1})).isEmpty()
    with pytest.raises(ValueError):
        build_mixing_plan(docs, {"web": -1})
