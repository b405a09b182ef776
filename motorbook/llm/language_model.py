"""Train a causal self-attention language model on a corpus, and score documents with it.

The model uses a class-factored hierarchical softmax. The network (see `attention`) predicts the next subword's class
from the preceding subwords (Goodman, 2001), and uses the same hidden state to predict each branch on the path through
that class's tree to the subword (Morin and Bengio, 2005). Context thus affects the choice between any two subwords.

Training uses local SGD (McMahan et al., 2017). Each round uses a different shard of the documents: every task updates
a local copy of the weights on its partition, and Spark averages the copies. An epoch thus covers every training token.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorbook.llm import attention
from motorbook.llm.batches import flatten_bytes, concat_ranges, iter_text_chunks
from motorbook.llm.subword_tree import SubwordTree
from motorbook.llm.subwords import Vocabulary

SMOOTHING = 0.1

# Weights are quantized to this step and summed as integers, so the model doesn't depend on task completion order.
_WEIGHT_QUANTIZATION_STEP = 2.0**-20
_PARTIAL_SUMS_SCHEMA = "slot int, amount long"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. The defaults are small enough to train on a full corpus with CPUs; larger sizes cost more."""

    width: int = 8
    context: int = 16
    overlap: int = 4
    classes: int = 16
    embeddings: int = 2048
    epochs: int = 1
    rounds: int = 4
    batch_windows: int = 500
    learning_rate: float = 0.03
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.overlap < self.context:
            raise ValueError("Windows must overlap by less than their length.")


@dataclass(frozen=True)
class LanguageModel:
    """Model weights and lookup tables. The lookup arrays are indexed by subword id; the last id is end-of-text."""

    settings: TrainingConfig
    weights: attention.Weights
    embedding_of: np.ndarray
    class_of: np.ndarray
    tree: SubwordTree


def train(
    tokens: DataFrame,
    vocabulary: Vocabulary,
    settings: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a model on the output of `subwords.tokenize`. The input is scanned once per round, so materialize it first.

    Empty input gives a uniform distribution over subwords. Only model-sized partial sums leave the executors.
    """
    partial_counts = tokens.select("ids").mapInArrow(
        partial(_count_subwords, size=vocabulary.end + 1), _PARTIAL_SUMS_SCHEMA
    )
    model = _init_model(
        _collect_sums(partial_counts, vocabulary.end + 1) + SMOOTHING,
        vocabulary.word_openers(),
        settings,
    )
    total_rounds = settings.epochs * settings.rounds
    for round_index in range(total_rounds):
        shard = tokens.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(settings.rounds))
            == round_index % settings.rounds
        )
        train_partition = partial(
            _train_partition,
            model=model,
            rate=settings.learning_rate * (1 - round_index / total_rounds),
            seed=round_index,
        )
        sums = _collect_sums(
            shard.select("ids").mapInArrow(train_partition, _PARTIAL_SUMS_SCHEMA),
            len(attention.flatten(model.weights)) + 1,
        )
        if total_steps := sums[-1]:
            mean_weights = (sums[:-1] * _WEIGHT_QUANTIZATION_STEP / total_steps).astype(
                np.float32
            )
            model = replace(
                model, weights=attention.unflatten(mean_weights, model.weights)
            )
    return model


def score(tokens: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_subwords` and `score` (total log10 probability) for each row of `subwords.tokenize`.

    Texts of any length are scored with overlapping sliding windows. Each subword is scored once, in the first window
    that contains it, so those beyond the initial window have at least `overlap` subwords of context. A null or empty
    text consists of only the end-of-text token. Rows are scored independently, even with null or duplicate ids, and
    empty input returns an empty result.
    """

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.weights | {"fork": np.asfortranarray(model.weights["fork"])}
        for chunk in iter_text_chunks(batches, column="ids"):
            ids, offsets = _unpack_token_ids(chunk["ids"], len(model.class_of))
            log_prob_sums = np.zeros(chunk.num_rows)
            for rows, inputs, targets, decisions, mask in _iter_window_batches(
                ids, offsets, model, model.settings.overlap
            ):
                log_probs = attention.compute_log_probabilities(
                    weights, inputs, targets, decisions
                )
                np.add.at(
                    log_prob_sums,
                    rows,
                    np.einsum("wp,wp->w", log_probs, mask).astype(log_prob_sums.dtype),
                )
            scores = {
                "n_subwords": np.diff(offsets),
                "score": log_prob_sums / np.log(10),
            }
            yield pa.record_batch({"doc_id": chunk["doc_id"], **scores})

    return tokens.select("doc_id", "ids").mapInArrow(
        score_partition, "doc_id long, n_subwords long, score double"
    )


def _init_model(
    counts: np.ndarray, is_word_start: np.ndarray, settings: TrainingConfig
) -> LanguageModel:
    """Initialize a model that predicts the unigram distribution given by `counts`, regardless of context."""
    rank = np.argsort(np.argsort(-counts, kind="stable"))
    # The most frequent subwords get dedicated embeddings; the rest share the last quarter of the table.
    num_dedicated = settings.embeddings * 3 // 4
    embedding_ids = np.where(
        rank < num_dedicated,
        rank,
        num_dedicated + rank % (settings.embeddings - num_dedicated),
    )

    # Classes have roughly equal probability mass, and group word-initial or continuation subwords of similar frequency.
    order = np.lexsort([rank, is_word_start])
    class_ids = np.empty(len(counts), np.int64)
    preceding_mass = (np.cumsum(counts[order]) - counts[order]) / counts.sum()
    class_ids[order] = np.unique(
        (preceding_mass * settings.classes).astype(int), return_inverse=True
    )[1]
    class_counts = np.bincount(class_ids, counts)

    shape = settings.embeddings, len(class_counts), settings.context, settings.width
    weights = attention.init_weights(*shape, settings.seed)
    weights["bias"][:, 0] = np.log(class_counts / counts.sum())
    tree = SubwordTree.build(counts, class_ids)
    weights["fork"] = np.zeros((settings.width, len(tree.log_odds)), np.float32)
    return LanguageModel(settings, weights, embedding_ids, class_ids, tree)


class _WindowBatch(NamedTuple):
    """Input windows with the target classes and branch decisions for their trailing positions.

    `counted` masks out positions past the end of a text.
    """

    rows: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    turns: list[attention.BranchDecisions]
    counted: np.ndarray


def _unpack_token_ids(
    packed: pa.Array, vocabulary_size: int
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed)
    ids = data.view(np.min_scalar_type(vocabulary_size - 1))
    return ids, offsets // ids.itemsize


def _iter_window_batches(
    ids: np.ndarray,
    offsets: np.ndarray,
    model: LanguageModel,
    overlap: int,
    shuffle_rng: np.random.Generator | None = None,
) -> Iterator[_WindowBatch]:
    """Yield batches of sliding windows. A text's first window predicts every position; later ones skip the overlap."""
    context = model.settings.context
    lengths = np.diff(offsets)
    windows_per_text = np.maximum(1, -((overlap - lengths) // (context - overlap)))
    rows = np.repeat(np.arange(len(lengths)), windows_per_text)
    starts = concat_ranges(np.zeros_like(windows_per_text), windows_per_text) * (
        context - overlap
    )
    # Each end-of-text token is also the first input of the next text. Left padding supplies one for the first text.
    padded = np.pad(ids, (1, context), constant_values=len(model.class_of) - 1)
    all_windows = np.lib.stride_tricks.sliding_window_view(padded, context + 1)

    for num_skipped in sorted({0, overlap}):
        window_indices = np.flatnonzero(np.where(starts > 0, overlap, 0) == num_skipped)
        order = (
            shuffle_rng.permutation(window_indices) if shuffle_rng else window_indices
        )
        masks_by_length = np.tri(
            context + 1, context - num_skipped, -1 - num_skipped, dtype=np.float32
        )
        for batch_indices in (
            np.array_split(order, -(-len(order) // model.settings.batch_windows))
            if len(order)
            else ()
        ):
            batch_rows = rows[batch_indices]
            batch_starts = starts[batch_indices]
            windows = all_windows[offsets[batch_rows] + batch_starts]
            inputs = model.embedding_of.take(windows[:, :-1])
            targets = model.class_of.take(windows[:, num_skipped + 1 :])
            decisions = model.tree.turns(windows[:, num_skipped + 1 :])
            yield _WindowBatch(
                batch_rows,
                inputs,
                targets,
                decisions,
                masks_by_length.take(
                    lengths[batch_rows] - batch_starts, axis=0, mode="clip"
                ),
            )


def _train_partition(
    batches: Iterable[pa.RecordBatch], model: LanguageModel, rate: float, seed: int
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield the quantized weights multiplied by the step count, followed by that count."""
    network_weights = dict(model.weights)
    tree_optimizer = attention.ColumnRmsProp(network_weights.pop("fork"), rate)
    optimizer = attention.Adam(network_weights, rate)
    shuffle_rng = np.random.default_rng([model.settings.seed, seed])
    for chunk in iter_text_chunks(batches, column="ids"):
        ids, offsets = _unpack_token_ids(chunk["ids"], len(model.class_of))
        for _, inputs, targets, decisions, mask in _iter_window_batches(
            ids, offsets, model, 0, shuffle_rng
        ):
            # Use a sparse update: a batch visits few tree nodes, and the rest have zero gradient.
            visited_nodes, decisions = _reindex_tree_nodes(
                decisions, tree_optimizer.table.shape[1]
            )
            weights = optimizer.weights | {
                "fork": tree_optimizer.table.T.take(visited_nodes, axis=0).T
            }
            gradients = attention.compute_gradients(
                weights, inputs, targets, mask, decisions
            )
            tree_optimizer.step(visited_nodes, gradients.pop("fork"))
            optimizer.step(gradients)
    trained_weights = attention.flatten(
        optimizer.weights | {"fork": tree_optimizer.table}
    )
    yield _to_partial_sums(
        np.append(
            np.rint(trained_weights / _WEIGHT_QUANTIZATION_STEP).astype(np.int64), 1
        )
        * optimizer.steps
    )


def _reindex_tree_nodes(
    decisions: list[attention.BranchDecisions], num_nodes: int
) -> tuple[np.ndarray, list[attention.BranchDecisions]]:
    """Return the visited tree nodes, and the branch decisions with node ids remapped to indices into that array."""
    is_visited = np.zeros(num_nodes, bool)
    new_indices = np.empty(num_nodes, np.intp)
    for group in decisions:
        is_visited[group.forks] = True
    visited_nodes = np.flatnonzero(is_visited)
    new_indices[visited_nodes] = np.arange(len(visited_nodes))
    return visited_nodes, [
        group._replace(forks=new_indices.take(group.forks)) for group in decisions
    ]


def _count_subwords(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(size, np.int64)
    for chunk in iter_text_chunks(batches, column="ids"):
        counts += np.bincount(_unpack_token_ids(chunk["ids"], size)[0], minlength=size)
    yield _to_partial_sums(counts)


def _to_partial_sums(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch(
        {"slot": indices.astype(np.int32), "amount": vector[indices]}
    )


def _collect_sums(partial_sums: DataFrame, size: int) -> np.ndarray:
    totals = partial_sums.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    vector = np.zeros(size, np.int64)
    vector[totals["slot"].to_numpy()] = totals["amount"].to_numpy()
    return vector
