"""A small causal self-attention network in NumPy, run by each training or scoring task.

The model has one block: token and position embeddings, one masked attention head, a residual connection, a ReLU and a
softmax. With a single head, the query and key projections only appear as their product, which is stored as one matrix.
The hidden state also predicts the `BranchDecisions` below the softmax output (a hierarchical softmax), using one
column of `fork` per internal tree node.

Activations are feature-major, with shape (features, batch positions). Sums and softmaxes then run along long rows,
which is much faster in NumPy than along a short last axis. Per-window matrix products never transpose their right
operand, because BLAS is several times slower for small matrices in that form. Per-decision lookups instead have one
row per decision, so a single copy gathers all its features; `fork` is fastest in column-major order.
"""

from collections.abc import Sequence
from itertools import zip_longest
from math import log
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

# Clip attention scores to this magnitude so their exponentials neither overflow nor underflow.
SCORE_LIMIT = 30.0

# Scores and logits are scaled to base 2, since exp2 costs half as much as exp.
_LOG2_E = 1 / log(2)

# Approximate number of positions per microbatch, chosen so activations fit in the CPU cache.
_MICROBATCH_POSITIONS = 4096


class BranchDecisions(NamedTuple):
    """Binary branch decisions for one microbatch (see `microbatch_slices`). A position can have any number of them.

    `places` holds the positions sorted by decision count, descending. Decisions are stored level by level in that
    order, and `levels` holds the count per level. Each level thus maps to a prefix of `places` and needs no lookup.
    `signs` is 1 or -1 for the branch taken, and `priors` holds the unconditional log odds of branch 1.
    """

    places: np.ndarray
    levels: list[int]
    forks: np.ndarray
    signs: np.ndarray
    priors: np.ndarray

    def spread(self, by_position: np.ndarray) -> np.ndarray:
        """Gather per-position rows into one row per decision."""
        ordered = by_position.take(self.places, axis=0)
        return np.concatenate([ordered[:count] for count in self.levels])

    def add_up(self, by_decision: np.ndarray) -> np.ndarray:
        """Sum per-decision rows into one row per position."""
        sums = np.zeros((len(self.places), *by_decision.shape[1:]), by_decision.dtype)
        start = 0
        for count in self.levels:
            sums[:count] += by_decision[start : start + count]
            start += count
        ranks = np.empty_like(self.places)
        ranks[self.places] = np.arange(len(ranks))
        return sums.take(ranks, axis=0)


def microbatch_slices(targets: np.ndarray) -> list[slice]:
    """Return slices that split a batch's windows into microbatches."""
    size = max(_MICROBATCH_POSITIONS // targets.shape[1], 1)
    return [slice(start, start + size) for start in range(0, len(targets), size)]


def init_weights(
    inputs: int, outputs: int, context: int, width: int, seed: int
) -> Weights:
    """Initialize random weights. The output projection starts at zero, so the untrained logits equal `bias`."""
    rng = np.random.default_rng(seed)
    weights = {
        "embedding": rng.normal(0, 0.3, (width, inputs)).T,
        "position": rng.normal(0.3, 0.3, (width, context)).T,
        "query_key": rng.normal(0, 1 / width, (width, width)),
        "value": rng.normal(0, width**-0.5, (width, width)),
        "output": np.zeros((outputs, width)),
        "bias": np.zeros((outputs, 1)),
    }
    return {
        name: np.ascontiguousarray(values, np.float32)
        for name, values in weights.items()
    }


def compute_log_probabilities(
    weights: Weights,
    windows: np.ndarray,
    targets: np.ndarray,
    decisions: Sequence[BranchDecisions] = (),
) -> np.ndarray:
    """Compute the natural log probability of each target and its branch decisions.

    Each target is conditioned on its window's inputs up to and including its own position. If a window has fewer
    targets than inputs, the targets align with its last positions.
    """

    def score_microbatch(
        microbatch: slice, microbatch_decisions: BranchDecisions | None
    ) -> np.ndarray:
        hidden, exp_logits = _forward(weights, windows[microbatch], targets.shape[1])[
            -2:
        ]
        target_probs = exp_logits.take(
            _flat_target_indices(targets[microbatch])
        ) / _column_sums(exp_logits)
        log_probs = np.log(np.maximum(target_probs, np.finfo(target_probs.dtype).tiny))
        if microbatch_decisions:
            products = weights["fork"].T.take(microbatch_decisions.forks, axis=0)
            products *= microbatch_decisions.spread(_to_position_major(hidden))
            log_probs -= microbatch_decisions.add_up(
                np.log(1 + _odds_against(microbatch_decisions, products))
            )
        return log_probs

    return np.concatenate(
        [
            score_microbatch(*pair)
            for pair in zip_longest(microbatch_slices(targets), decisions)
        ]
    ).reshape(targets.shape)


def compute_gradients(
    weights: Weights,
    windows: np.ndarray,
    targets: np.ndarray,
    loss_mask: np.ndarray,
    decisions: Sequence[BranchDecisions] = (),
) -> Weights:
    """Compute the gradient of the mean cross-entropy over the positions selected by `loss_mask`."""
    loss_weights = loss_mask.astype(weights["bias"].dtype) / int(loss_mask.sum())
    grads = {
        name: np.zeros(param.shape, param.dtype, "F" if name == "fork" else "C")
        for name, param in weights.items()
    }
    for microbatch, microbatch_decisions in zip_longest(
        microbatch_slices(targets), decisions
    ):
        _backward(
            weights,
            windows[microbatch],
            targets[microbatch],
            loss_weights[microbatch],
            microbatch_decisions,
            grads,
        )
    return grads


class _ForwardCache(NamedTuple):
    """Forward-pass activations cached for the backward pass.

    `keys` and `attention` hold one matrix per window, with one row per key position. Attention is unnormalized:
    `embedded` ends with a row of ones, so the weighted sum of embeddings also yields the softmax denominators, `totals`.
    """

    keys: np.ndarray
    embedded: np.ndarray
    attention: np.ndarray
    totals: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


def _forward(weights: Weights, windows: np.ndarray, num_queries: int) -> _ForwardCache:
    """Run the forward pass. Only each window's last `num_queries` positions are queries; all are keys and values."""
    keys = weights["embedding"].take(windows, axis=0)
    keys += weights["position"]
    num_windows, context, width = keys.shape
    embedded = np.empty((width + 1, windows.size), keys.dtype)
    _to_feature_major(keys.reshape(-1, width), out=embedded[:-1])
    embedded[-1] = 1
    query_inputs = (
        embedded[:-1]
        .reshape(width, num_windows, context)[:, :, -num_queries:]
        .reshape(width, -1)
    )

    attention = keys @ _view_by_window(
        _LOG2_E * _scaled_query_key(weights) @ query_inputs, num_windows
    )
    np.exp2(
        attention.clip(-SCORE_LIMIT * _LOG2_E, SCORE_LIMIT * _LOG2_E, out=attention),
        out=attention,
    )
    attention *= (
        np.arange(context)[:, None] <= np.arange(context - num_queries, context)
    ).astype(keys.dtype)
    sums = _matmul_per_window(embedded, attention)
    attended = sums[:-1]
    attended /= sums[-1]

    hidden = weights["value"] @ attended
    hidden += query_inputs
    np.maximum(hidden, np.zeros(hidden.shape[1], hidden.dtype), out=hidden)
    logits = _LOG2_E * weights["output"] @ hidden
    logits += _LOG2_E * weights["bias"]
    logits -= logits.max(axis=0)
    return _ForwardCache(
        keys,
        embedded,
        attention,
        sums[-1],
        attended,
        hidden,
        np.exp2(logits, out=logits),
    )


def _backward(
    weights: Weights,
    windows: np.ndarray,
    targets: np.ndarray,
    loss_weights: np.ndarray,
    decisions: BranchDecisions | None,
    grads: Weights,
) -> None:
    """Accumulate the cross-entropy gradients into `grads`, weighting each position by `loss_weights`."""
    keys, embedded, attention, totals, attended, hidden, d_logits = _forward(
        weights, windows, windows.shape[1]
    )
    num_windows, context, width = keys.shape
    d_logits *= loss_weights.ravel() / _column_sums(d_logits)
    np.subtract.at(
        d_logits.ravel(), _flat_target_indices(targets), loss_weights.ravel()
    )
    states = _to_position_major(hidden)
    grads["output"] += d_logits @ states
    grads["bias"] += _column_sums(d_logits.T)[:, None]
    d_hidden = weights["output"].T @ d_logits
    if decisions:
        node_vectors = weights["fork"].T.take(decisions.forks, axis=0)
        states = decisions.spread(states)
        odds_against = _odds_against(decisions, products := node_vectors * states)
        d_branch_logits = _broadcast_to_columns(
            -decisions.signs
            * decisions.spread(loss_weights.ravel())
            * odds_against
            / (1 + odds_against),
            out=products,
        )
        _scatter_add_rows(
            grads["fork"].T,
            decisions.forks,
            np.multiply(states, d_branch_logits, out=states),
        )
        d_hidden += _to_feature_major(
            decisions.add_up(
                np.multiply(node_vectors, d_branch_logits, out=node_vectors)
            )
        )
    d_hidden *= hidden > 0
    grads["value"] += d_hidden @ attended.T

    d_sums = np.empty_like(embedded)
    np.matmul(weights["value"].T, d_hidden, out=d_sums[:-1])
    d_sums[-1] = -np.einsum("fp,fp->p", d_sums[:-1], attended)
    d_sums /= totals
    d_scores = _view_by_window(embedded, num_windows).mT @ _view_by_window(
        d_sums, num_windows
    )
    d_scores *= attention
    query_key = _scaled_query_key(weights)
    d_keys = attention @ _to_position_major(d_sums[:-1]).reshape(keys.shape)
    d_keys += d_scores @ (keys.reshape(-1, width) @ query_key.T.copy()).reshape(
        keys.shape
    )
    d_queries = _matmul_per_window(embedded[:-1], d_scores)
    grads["query_key"] += d_queries @ embedded[:-1].T / width

    d_hidden += query_key.T @ d_queries
    d_keys += _to_position_major(d_hidden).reshape(keys.shape)
    _scatter_add_rows(grads["embedding"], windows.ravel(), d_keys.reshape(-1, width))
    grads["position"] += _column_sums(d_keys.reshape(num_windows, -1)).reshape(
        context, width
    )


def _odds_against(decisions: BranchDecisions, products: np.ndarray) -> np.ndarray:
    """Compute the odds against each branch taken, from elementwise products of node vectors and hidden states."""
    logits = _column_sums(products.T) + decisions.priors
    return np.exp(-decisions.signs * logits.clip(-SCORE_LIMIT, SCORE_LIMIT))


def _scatter_add_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Scatter-add `rows` into `table` at `indices`. Feature pairs are viewed as complex numbers to halve the passes."""
    if rows.shape[1] % 2 == 0:
        table, rows = (
            values.view(np.result_type(values, np.complex64))
            for values in (table, rows)
        )
    for sums, values in zip(table.T, rows.T):
        np.add.at(sums, indices, values)


def _to_position_major(activations: np.ndarray) -> np.ndarray:
    """Return a transposed copy. Here and below, matmul is several times faster than NumPy's copy of short rows."""
    return activations.T @ np.eye(len(activations), dtype=activations.dtype)


def _to_feature_major(rows: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    return np.matmul(np.eye(rows.shape[1], dtype=rows.dtype), rows.T, out=out)


def _broadcast_to_columns(values: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Copy `values` to every column of `out`. Zero-pads because NumPy only uses BLAS for an inner dimension >= 2."""
    return np.matmul(
        np.stack([values, np.zeros_like(values)]).T,
        np.ones((2, out.shape[1]), out.dtype),
        out=out,
    )


def _view_by_window(activations: np.ndarray, num_windows: int) -> np.ndarray:
    """Return a view with shape (windows, features, positions)."""
    return activations.reshape(len(activations), num_windows, -1).swapaxes(0, 1)


def _matmul_per_window(activations: np.ndarray, matrices: np.ndarray) -> np.ndarray:
    """Multiply each window's columns of `activations` by that window's matrix."""
    num_windows, _, num_positions = matrices.shape
    product = np.empty(
        (len(activations), num_windows * num_positions), activations.dtype
    )
    np.matmul(
        _view_by_window(activations, num_windows),
        matrices,
        out=_view_by_window(product, num_windows),
    )
    return product


def _scaled_query_key(weights: Weights) -> np.ndarray:
    """Divide `query_key` by the width. Otherwise the softmax saturates in a few steps and attention stops learning."""
    return weights["query_key"] / len(weights["query_key"])


def _column_sums(values: np.ndarray) -> np.ndarray:
    return np.ones(values.shape[-2], values.dtype) @ values


def _flat_target_indices(targets: np.ndarray) -> np.ndarray:
    return targets.ravel() * targets.size + np.arange(targets.size)


class Adam:
    """Adam optimizer (Kingma and Ba). Updates its own copy of the weights."""

    def __init__(self, weights: Weights, rate: float):
        self.vector = flatten(weights)
        self.weights = unflatten(self.vector, weights)
        self._mean, self._square = np.zeros_like(self.vector), np.zeros_like(
            self.vector
        )
        self._rate, self.steps = rate, 0

    def step(self, grads: Weights) -> None:
        self.steps += 1
        rate = self._rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        # The offset keeps the moments of unused embeddings from decaying into slow subnormal numbers.
        grad = flatten(grads) + 1e-15
        self._mean += 0.1 * (grad - self._mean)
        self._square += 0.01 * (grad * grad - self._square)
        self.vector -= rate * self._mean / (np.sqrt(self._square) + 1e-8)


class ColumnRmsProp:
    """Sparse RMSProp optimizer. Each step updates only a few columns of its own copy of a wide weight matrix."""

    def __init__(self, table: np.ndarray, rate: float):
        self.table, self._rate = table.copy("F"), rate
        self._square, self._steps = np.zeros((2, table.shape[1]), table.dtype)

    def step(self, columns: np.ndarray, grads: np.ndarray) -> None:
        self._steps[columns] = steps = self._steps[columns] + 1
        self._square[columns] = mean_square = 0.99 * self._square[
            columns
        ] + 0.01 * _column_sums(grads**2) / len(grads)
        rates = -self._rate / (np.sqrt(mean_square / (1 - 0.99**steps)) + 1e-8)
        _scatter_add_rows(
            self.table.T, columns, np.multiply(grads.T, rates[:, None], order="C")
        )


def flatten(weights: Weights) -> np.ndarray:
    return np.concatenate([weights[name].ravel() for name in sorted(weights)])


def unflatten(vector: np.ndarray, template: Weights) -> Weights:
    """Split a flattened vector into views with the shapes in `template`."""
    names = sorted(template)
    parts = np.split(vector, np.cumsum([template[name].size for name in names[:-1]]))
    return {
        name: part.reshape(template[name].shape) for name, part in zip(names, parts)
    }
