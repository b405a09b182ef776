"""Compare the generic operators with brute-force results, using low thresholds to exercise the large-group paths."""

import itertools
import math
import random
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from motorbook.operators.balancing import ConvergenceError, fit_rating_factors
from motorbook.operators.components import (
    connected_components,
    link_by_shared_attributes,
)
from motorbook.operators.dedup import flag_duplicates, keep_latest
from motorbook.operators.frames import make_unique_names, repeat_rows
from motorbook.operators.intervals import find_overlapping_pairs
from motorbook.operators.joins import skew_join, as_of_join
from motorbook.operators.ordered import has_large_group, with_next_value, with_position
from motorbook.operators.quantiles import aggregate_with_quantile
from motorbook.operators.similarity import find_fuzzy_matches
from motorbook.session import materialize
from tests.support import assert_same_rows, to_sorted_rows, create_isolated_session, utc


@pytest.fixture(scope="module")
def spread(spark):
    """Return a session with broadcast joins and partition coalescing disabled, so groups span multiple tasks."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return create_isolated_session(spark, settings)


@pytest.fixture(scope="module")
def skewed(spread):
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 5 + ["", *map(str, range(30))]
    values = [None, -0.5, *map(float, range(40))]
    rows = [(rng.choice(keys), rng.choice(values), row_id) for row_id in range(500)] + [
        ("single", None, 500)
    ]
    return materialize(spread.createDataFrame(rows, "key string, value double, id int"))


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(skewed, how):
    lookup_df = skewed.where("id < 20").select("key", F.col("id").alias("partner"))
    assert_same_rows(
        skew_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_flag_duplicates_treats_nulls_as_equal(skewed):
    rows = to_sorted_rows(skewed)
    counts = Counter(row[:2] for row in rows)
    assert_same_rows(
        flag_duplicates(skewed, ["key", "value"], "again"),
        [(*row, counts[row[:2]] > 1) for row in rows],
    )


def test_keep_latest_returns_whole_row_and_sorts_nulls_last(spark):
    early, late = utc("2024-01-01"), utc("2024-01-02")
    rows = [
        ("a", "x", early),
        ("a", None, late),
        ("b", None, late),
        ("b", "z", late),
        ("b", "é", late),
    ]
    rows += [(None, "a", None), (None, "b", early)]
    latest_df = keep_latest(
        spark.createDataFrame(rows, "key string, tie string, at timestamp"),
        ["key"],
        "at",
        ["tie"],
    )
    assert_same_rows(
        latest_df, [("a", None, late), ("b", "z", late), (None, "b", early)]
    )


def test_with_next_value_matches_lead_across_partitions(skewed):
    assert has_large_group(skewed, ["key"], limit=100) and not has_large_group(
        skewed, ["id"], limit=1
    )
    expected = skewed.withColumn(
        "next", F.lead("value").over(Window.partitionBy("key").orderBy("value", "id"))
    )
    assert_same_rows(
        with_next_value(skewed, ["key"], ["value", "id"], "next"), expected
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_with_position_matches_window_counts_across_partitions(skewed, keys):
    window = Window.partitionBy(*keys)
    columns = {
        "position": F.count("*").over(window.orderBy("value", "id")),
        "group_size": F.count("*").over(window),
    }
    assert_same_rows(
        with_position(skewed, keys, ["value", "id"]), skewed.withColumns(columns)
    )


@pytest.mark.parametrize("rank_error", [0, 1e-4])
def test_quantile_returns_nearest_rank_value(spread, skewed, rank_error):
    non_finite_rows = [
        ("huge", math.inf, 0),
        ("huge", math.nan, 0),
        ("nan", math.nan, 0),
    ]
    df = skewed.union(spread.createDataFrame(non_finite_rows, skewed.schema))
    expected = []
    for key, group in itertools.groupby(to_sorted_rows(df), lambda row: row[0]):
        values = sorted(
            (row[1] for row in group if row[1] is not None),
            key=lambda value: (math.isnan(value), value),
        )
        expected.append(
            (key, values[math.ceil(len(values) / 4) - 1] if values else None)
        )
    assert_same_rows(
        aggregate_with_quantile(df, ["key"], "value", Fraction(1, 4), "q", rank_error),
        expected,
    )


def test_as_of_join_selects_latest_version_on_or_before_date(spread):
    versions = [
        ("a", day(2), "first"),
        ("a", day(5), None),
        ("a", day(9), "third"),
        (None, day(0), "nobody's"),
    ]
    expected = [
        ("a", day(1), None),
        ("a", day(2), "first"),
        ("a", day(2), "first"),
        ("a", day(6), None),
    ]
    expected += [
        ("a", day(30), "third"),
        ("a", None, None),
        (None, day(3), None),
        ("b", day(3), None),
    ]
    events_df = spread.createDataFrame(
        [row[:2] for row in expected], "key string, day date"
    )
    versions_df = spread.createDataFrame(
        versions, "key string, since date, value string"
    )
    assert_same_rows(
        as_of_join(events_df, "day", versions_df, "since", ["key"]), expected
    )


def test_finds_each_overlapping_pair_once(spread):
    rng, periods = random.Random(2), []
    for period_id in range(150):
        start = rng.randrange(0, 400, 5)
        end = rng.choice([None, day(start), day(start + 5), day(start + 70), date.max])
        periods.append((rng.choice("aaabc"), day(start), period_id, end))
    pairs = itertools.combinations(sorted(periods), 2)
    expected = [
        (a[2], b[2]) for a, b in pairs if a[0] == b[0] and b[1] <= (a[3] or date.max)
    ]
    periods_df = spread.createDataFrame(
        periods, "key string, start date, id int, end date"
    )
    overlaps_df = find_overlapping_pairs(
        periods_df, ["key"], "id", "start", "end", rows_per_lane=10
    )
    assert_same_rows(
        overlaps_df.select(F.col("earlier.id").alias("a"), "later.id"), expected
    )


def test_connected_components_handles_long_chains_and_star_graphs(spread):
    ids = [f"n{number:03d}" for number in random.Random(4).sample(range(400), 400)]
    chain, star = ids[:300], ids[300:]
    edges = [
        *itertools.pairwise(chain),
        *[(star[0], node) for node in star],
        (chain[1], chain[0]),
    ]
    components_df = connected_components(
        spread.createDataFrame(edges, "node string, root string"), local_edges=10
    )
    assert_same_rows(
        components_df,
        [(node, min(component)) for component in (chain, star) for node in component],
    )


def test_shared_attribute_links_n_nodes_with_n_minus_one_edges(skewed):
    assert link_by_shared_attributes(skewed, "id", ["key"]).count() == sum(
        count - 1
        for key, count in to_sorted_rows(skewed.groupBy("key").count())
        if key is not None
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("crowd_size", [1, 6, 10_000])
def test_fuzzy_matching_finds_all_pairs_within_edit_distance(spread, crowd_size):
    rng = random.Random(6)
    texts = {"".join(rng.choices("abé😀", k=rng.randint(1, 9))) for _ in range(250)}
    texts |= {"ab" * 30 + infix + "c" * 20 for infix in ("", "x", "xy", "xyz", "yx")}
    rows = sorted((rng.choice([1, 1, 1, 2]), text) for text in sorted(texts))
    pairs = [
        (a[1], b[1], edit_distance(a[1], b[1]))
        for a, b in itertools.combinations(rows, 2)
        if a[0] == b[0]
    ]
    matches_df = find_fuzzy_matches(
        spread.createDataFrame(rows, "block int, name string"),
        ["block"],
        "name",
        crowd_size,
    )
    names_df = matches_df.select(
        F.col("a.name").alias("first"), "b.name", "edit_distance"
    )
    assert_same_rows(names_df, [pair for pair in pairs if pair[2] <= 2])


def test_repeats_rows_across_chunks(spark):
    df = spark.createDataFrame(
        [("none", 0), ("one", 1), ("even", 6), ("many", 10)], "name string, copies long"
    )
    assert Counter(to_sorted_rows(repeat_rows(df, "copies", chunk=3))) == {
        ("one",): 1,
        ("even",): 6,
        ("many",): 10,
    }


def test_make_unique_names_is_case_insensitive():
    assert make_unique_names(["ID", "x_id", "note", "Note"], ["id"], "x_") == [
        "x_ID",
        "x_x_id",
        "note",
        "x_Note",
    ]


@pytest.fixture(scope="module")
def cells(spark):
    rows = [
        ("a", "x", 100, 10),
        ("a", None, 80, 30),
        ("b", "x", 90, 5),
        ("b", None, 100, 40),
        ("c", "x", 7, 0),
    ]
    return spark.createDataFrame(
        rows, "kind string, place string, policies long, claims long"
    )


FACTORS = {"kind": "kind_factor", "place": "place_factor"}


def test_rating_factors_reproduce_marginal_totals(cells):
    fitted_pdf = fit_rating_factors(
        cells, FACTORS, "policies", "claims", "fitted"
    ).toPandas()
    assert list(fitted_pdf.fitted) == pytest.approx(
        list(fitted_pdf.policies * fitted_pdf.kind_factor * fitted_pdf.place_factor)
    )
    for variable, factor in FACTORS.items():
        levels = fitted_pdf.groupby(variable, dropna=False)
        assert list(levels.fitted.sum()) == pytest.approx(
            list(levels.claims.sum()), rel=1e-3, abs=0.01
        )
        assert (levels[factor].nunique() == 1).all()


def test_fit_rating_factors_warns_when_not_converged(cells):
    with pytest.warns(ConvergenceError):
        fit_rating_factors(cells, FACTORS, "policies", "claims", "fitted", max_sweeps=1)
