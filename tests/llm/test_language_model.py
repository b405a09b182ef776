"""Test the attention network, its training on Spark, and neural and unigram scores against naive implementations."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from motorbook.llm import attention, language_model, unigram
from motorbook.llm.corpus import store
from motorbook.llm.subword_tree import SubwordTree
from motorbook.llm.subwords import Vocabulary, tokenize
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_doc_id, make_documents_df, prose
from tests.support import assert_same_rows

LETTERS = "abcd"
# All 256 byte values, plus a few single-letter words.
SUBWORDS = [bytes([byte]) for byte in range(256)] + [
    f" {letter}".encode() for letter in LETTERS + "x"
]
TINY_VOCABULARY = Vocabulary({subword: rank for rank, subword in enumerate(SUBWORDS)})


def echo(seed: int, faithful: bool = True) -> str:
    """Generate a copy-task example: a letter, two fillers and the same letter (a different one if not `faithful`).

    Predicting the repeated letter requires three words of context.
    """
    first, other = random.Random(seed).sample(LETTERS, 2)
    return f"{first} x x {first if faithful else other}"


@pytest.fixture(scope="module")
def network():
    rng = np.random.default_rng(0)
    initial_weights = attention.init_weights(
        inputs=7, outputs=5, context=6, width=4, seed=0
    )
    weights = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in initial_weights.items()
    }
    return weights, rng.integers(0, 7, (3, 6)), rng.integers(0, 5, (3, 6))


@pytest.fixture(scope="module")
def model(spark) -> language_model.LanguageModel:
    config = language_model.TrainingConfig(
        width=16, context=6, overlap=3, classes=64, epochs=2, rounds=2, batch_windows=16
    )
    return language_model.train(
        store(
            tokenize(
                make_documents_df(spark, map(echo, range(12_000))), TINY_VOCABULARY
            )
        ),
        TINY_VOCABULARY,
        config,
    )


def test_gradients_match_finite_differences(network):
    weights, windows, targets = network
    loss_mask = windows > 1
    flat_weights = attention.flatten(weights)

    def loss(params: np.ndarray) -> float:
        return -attention.compute_log_probabilities(
            attention.unflatten(params, weights), windows, targets
        )[loss_mask].mean()

    numerical_gradients = [
        (loss(flat_weights + step) - loss(flat_weights - step)) / 2e-6
        for step in np.eye(len(flat_weights)) * 1e-6
    ]
    assert attention.flatten(
        attention.compute_gradients(weights, windows, targets, loss_mask)
    ) == pytest.approx(numerical_gradients, abs=1e-6)


def test_hierarchical_softmax_gradients_match_finite_differences_across_slices(network):
    (weights, windows, _), rng, class_of = (
        network,
        np.random.default_rng(1),
        np.arange(20) % 5,
    )
    tree = SubwordTree.build(rng.uniform(1, 9, 20), class_of)
    ids = rng.integers(0, 20, windows.shape)
    weights = weights | {"fork": rng.normal(0, 0.7, (4, len(tree.log_odds)))}
    flat_weights = attention.flatten(weights)

    def loss(params: np.ndarray) -> float:
        log_probs = attention.compute_log_probabilities(
            attention.unflatten(params, weights),
            windows,
            class_of[ids],
            tree.turns(ids),
        )
        return -log_probs[windows > 1].mean()

    numerical_gradients = [
        (loss(flat_weights + step) - loss(flat_weights - step)) / 2e-6
        for step in np.eye(len(flat_weights)) * 1e-6
    ]
    inputs, target_ids = (np.repeat(values, 1000, axis=0) for values in (windows, ids))
    gradients = attention.compute_gradients(
        weights, inputs, class_of[target_ids], inputs > 1, tree.turns(target_ids)
    )
    assert attention.flatten(gradients) == pytest.approx(numerical_gradients, abs=1e-6)


def test_network_matches_naive_per_position_attention(network):
    weights, windows, targets = network
    expected = np.empty(targets.shape)
    for window, position in np.ndindex(targets.shape):
        embeddings = (weights["embedding"][windows[window]] + weights["position"])[
            : position + 1
        ]
        exp_scores = np.exp(
            embeddings @ weights["query_key"] @ embeddings[-1] / embeddings.shape[1]
        )
        hidden = np.maximum(
            weights["value"] @ (exp_scores @ embeddings / exp_scores.sum())
            + embeddings[-1],
            0,
        )
        logits = weights["output"] @ hidden + weights["bias"][:, 0]
        expected[window, position] = logits[
            targets[window, position]
        ] - np.logaddexp.reduce(logits)
    assert attention.compute_log_probabilities(
        weights, windows, targets
    ) == pytest.approx(expected)
    assert attention.compute_log_probabilities(
        weights, windows, targets[:, 2:]
    ) == pytest.approx(expected[:, 2:])


def test_multi_slice_batch_gradient_is_mean_of_window_gradients(network):
    weights, windows, targets = network
    batch = windows, targets, windows > 1
    large_batch_gradients = attention.compute_gradients(
        weights, *[np.repeat(values, 1000, axis=0) for values in batch]
    )
    assert attention.flatten(large_batch_gradients) == pytest.approx(
        attention.flatten(attention.compute_gradients(weights, *batch))
    )


def test_attention_is_causal_and_windows_are_independent(network):
    weights, windows, targets = network
    perturbed = windows.copy()
    perturbed[1, 3] = (perturbed[1, 3] + 1) % 7
    before, after = (
        attention.compute_log_probabilities(weights, inputs, targets)
        for inputs in (windows, perturbed)
    )
    assert np.argwhere(before != after).tolist() == [[1, 3], [1, 4], [1, 5]]


def test_subwords_decode_to_lowercased_words(spark):
    vocabulary = Vocabulary.load()
    subword_by_id = {rank: subword for subword, rank in vocabulary.ranks.items()}
    texts = [*EDGE_CASE_TEXTS, "Hello, WORLD <|endoftext|>", prose(1, 20_000)]
    for doc_id, row in index_by_doc_id(
        tokenize(make_documents_df(spark, texts), vocabulary)
    ).items():
        *ids, last_id = np.frombuffer(row["ids"], vocabulary.id_type)
        words = (texts[doc_id] or "").encode().lower().split()
        assert last_id == vocabulary.end and b"".join(
            map(subword_by_id.get, ids)
        ) == b"".join(b" " + word for word in words)


def test_model_learns_copy_task(spark, model):
    texts = [echo(-seed, is_copy) for is_copy in (True, False) for seed in range(1, 21)]
    scores = index_by_doc_id(
        language_model.score(
            tokenize(make_documents_df(spark, texts), TINY_VOCABULARY), model
        )
    )
    optimal_score = math.log10(1 / len(LETTERS))
    assert all(
        scores[doc_id]["score"] == pytest.approx(optimal_score, abs=0.15)
        for doc_id in range(20)
    )
    assert all(scores[doc_id]["score"] < optimal_score - 1 for doc_id in range(20, 40))


def test_context_distinguishes_subwords_with_same_class_and_frequency(spark):
    config = language_model.TrainingConfig(
        context=6, overlap=3, classes=1, batch_windows=16
    )
    trained_model = language_model.train(
        store(
            tokenize(make_documents_df(spark, ["a b", "c d"] * 3000), TINY_VOCABULARY)
        ),
        TINY_VOCABULARY,
        config,
    )
    results = index_by_doc_id(
        language_model.score(
            tokenize(
                make_documents_df(spark, ["a b", "c d", "a d", "c b"]), TINY_VOCABULARY
            ),
            trained_model,
        )
    )
    scores = [results[doc_id]["score"] for doc_id in range(4)]
    assert min(scores[:2]) > max(scores[2:]) + 1


def test_subword_probabilities_sum_to_one(model):
    windows = np.tile(
        model.embedding_of[[TINY_VOCABULARY.end, 256, 260, 260, 0, 0]],
        (TINY_VOCABULARY.end + 1, 1),
    )
    ids = np.tile(np.arange(TINY_VOCABULARY.end + 1)[:, None], 6)
    log_probs = attention.compute_log_probabilities(
        model.weights, windows, model.class_of[ids], model.tree.turns(ids)
    )
    assert np.exp(log_probs).sum(axis=0) == pytest.approx([1] * 6, abs=1e-4)


def test_each_subword_is_scored_once_in_first_containing_window(spark, model):
    texts = [
        *[" ".join(random.Random(size).choices("abcdx", k=size)) for size in range(15)],
        *EDGE_CASE_TEXTS,
    ]
    rows = [*texts, {"doc_id": None, "text": "a x"}, {"doc_id": 3, "text": "b"}]
    tokens_df = tokenize(make_documents_df(spark, rows), TINY_VOCABULARY)
    expected = []
    for doc_id, packed_ids in tokens_df.collect():
        ids, total_log_prob = [
            TINY_VOCABULARY.end,
            *np.frombuffer(packed_ids, TINY_VOCABULARY.id_type),
        ], 0.0
        for position, target in enumerate(ids[1:]):
            start = next(
                start for start in range(0, len(ids), 3) if position < start + 6
            )
            window = model.embedding_of[np.resize(ids[start : position + 1], (1, 6))]
            target_ids = np.full((1, 6), target)
            log_probs = attention.compute_log_probabilities(
                model.weights,
                window,
                model.class_of[target_ids],
                model.tree.turns(target_ids),
            )
            total_log_prob += float(log_probs[0, position - start])
        expected.append(
            (
                doc_id,
                len(ids) - 1,
                pytest.approx(total_log_prob / math.log(10), rel=1e-4, abs=1e-4),
            )
        )
    actual = language_model.score(tokens_df, model).collect()
    assert sorted(map(tuple, actual), key=lambda row: str(row[:2])) == sorted(
        expected, key=lambda row: str(row[:2])
    )


def test_empty_training_set_yields_uniform_distribution(spark):
    empty_df = tokenize(make_documents_df(spark, []), TINY_VOCABULARY)
    untrained_model = language_model.train(empty_df, TINY_VOCABULARY)
    [(_, count, score)] = language_model.score(
        tokenize(make_documents_df(spark, ["a b"]), TINY_VOCABULARY), untrained_model
    ).collect()
    assert (count, score) == (
        3,
        pytest.approx(-3 * math.log10(TINY_VOCABULARY.end + 1)),
    )
    assert language_model.score(empty_df, untrained_model).isEmpty()


@pytest.mark.parametrize(
    ("training_rows", "common_words"),
    [(12, unigram.MAX_COMMON_WORDS), (12, 10), (12, 0), (0, 10)],
)
def test_unigram_scores_are_independent_of_common_word_limit(
    spark, training_rows, common_words
):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(8)), "THE One İß " + "a" * 3000]
    tokenized_docs = [[*(text or "").encode().lower().split(), None] for text in texts]
    counts = Counter(
        token for tokens in tokenized_docs[:training_rows] for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    scores = [
        sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens)
        for tokens in tokenized_docs
    ]
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            scores[doc_id],
        )
        for doc_id, tokens in enumerate(tokenized_docs)
    ]
    token_counts = unigram.token_counts(make_documents_df(spark, texts[:training_rows]))
    assert_same_rows(
        unigram.unigram_scores(
            make_documents_df(spark, texts), token_counts, common_words
        ),
        expected,
    )


@pytest.mark.parametrize("width", [3, 4])
def test_tree_branches_are_level_ordered_and_yield_path_gradients(network, width):
    (_, windows, _), rng, class_of = (
        network,
        np.random.default_rng(2),
        np.arange(20).clip(max=1),
    )
    tree = SubwordTree.build(rng.uniform(1, 99, 20), class_of)
    ids = np.arange(18).reshape(windows.shape)
    [branches] = tree.turns(ids)
    assert branches.levels == sorted(branches.levels, reverse=True)
    paths = [
        tree.paths[tree.offsets[subword] : tree.offsets[subword + 1]]
        for subword in ids.ravel()
    ]
    assert branches.add_up(branches.forks).tolist() == [
        sum(path >> 1) for path in paths
    ]

    initial_weights = attention.init_weights(7, 2, 6, width, seed=0) | {
        "fork": np.empty((width, len(tree.log_odds)))
    }
    weights = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in initial_weights.items()
    }
    batch = (windows, class_of[ids])
    step = rng.normal(0, 1e-6, weights["fork"].shape)
    log_prob_minus, log_prob_plus = (
        attention.compute_log_probabilities(
            weights | {"fork": weights["fork"] + delta}, *batch, [branches]
        ).mean()
        for delta in (-step, step)
    )
    gradients = attention.compute_gradients(
        weights, *batch, np.ones(ids.shape), [branches]
    )
    assert (gradients["fork"] * step).sum() == pytest.approx(
        (log_prob_minus - log_prob_plus) / 2, rel=1e-5
    )
