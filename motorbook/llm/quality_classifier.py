"""Semi-supervised quality classifier using co-training (Blum and Mitchell, 1998), for corpora with few labels.

Two logistic regression models are trained on separate feature views. The *content* view has word and character
features. The *metadata* view has crawl metadata: source, language, size, layout and compressibility. In each round,
both models score all unlabelled documents, and each model's most confident predictions become pseudo-labels for the
other. The models are calibrated on held-out labelled rows and combined by multiplying their odds.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorbook.llm.batches import (
    to_binary_array,
    flatten_bytes,
    split_words,
    iter_text_chunks,
)
from motorbook.llm.corpus import store, select_texts, exclude_documents
from motorbook.operators.frames import union_all
from motorbook.operators.joins import skew_join

WORD_BUCKETS = 256
CATEGORY_BUCKETS = 64

# Bin edges for each page metric. Binning lets a linear model fit nonlinear effects.
METADATA_BIN_EDGES = {
    "bytes": np.geomspace(16, 65536, 13),
    "bytes_per_line": np.geomspace(8, 2048, 9),
    "bytes_per_word": np.linspace(3, 12, 37),
    "bytes_per_character": np.array([1.001, 1.02, 1.05, 1.1, 1.2, 1.5, 2, 2.5]),
    "compressed_share": np.linspace(0.05, 1, 39),
}
VIEW_DIMENSIONS = {
    "content": WORD_BUCKETS + 129 + 3,
    "metadata": CATEGORY_BUCKETS + sum(map(len, METADATA_BIN_EDGES.values())),
}


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. Models are fitted on the driver using up to `max_labelled` labelled rows, sampled by id
    hash, plus `growth` pseudo-labels per view and round. Pseudo-labels need a probability of at least `confidence`.
    """

    label: str = "quality"
    categories: Sequence[str] = ("source", "lang")
    max_labelled: int = 10_000
    rounds: int = 3
    growth: int = 500
    confidence: float = 0.9
    threshold: float = 0.5


@dataclass(frozen=True)
class QualityClassifier:
    """Trained model: calibrated weights per view (intercept last), prior log odds and pseudo-label counts per view."""

    weights: dict[str, np.ndarray]
    prior: float
    taught: dict[str, int]


class _LabelledExamples(NamedTuple):
    features: np.ndarray
    labels: np.ndarray


def score_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Co-train on the documents and their `labels` (`doc_id` and a 0/1 label), then score every row.

    The result has `doc_id`, each view's probability of label 1, the combined `quality_score`, and `kept`, which is
    true for scores at or above the threshold. Null texts are treated as empty, null is a separate category, and long
    texts are not truncated. Rows with null or duplicate ids are scored independently. Null and conflicting labels are
    ignored. If either class has fewer than two labels, every row gets the smoothed label mean, so all rows are kept
    by default when there are no labels. Other columns are ignored, and empty input gives an empty result.
    """
    views = store(build_feature_views(docs, config.categories))
    return classify(views, co_train(views, labels, config), config.threshold)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Keep documents that have an id with no rows rejected by `score_quality`, preserving all columns."""
    return exclude_documents(
        docs, score_quality(docs, labels, config).filter(~F.col("kept"))
    )


def build_feature_views(docs: DataFrame, category_cols: Sequence[str]) -> DataFrame:
    """Return each row's `doc_id` with its `content` and `metadata` features as packed float16 vectors."""
    buckets = [
        F.pmod(F.xxhash64(F.lit(name), F.col(name)), F.lit(CATEGORY_BUCKETS))
        for name in category_cols
    ]
    texts = select_texts(docs, F.array(*buckets).cast("array<int>").alias("categories"))
    return texts.mapInArrow(
        _extract_views, "doc_id long, content binary, metadata binary"
    )


def co_train(
    views: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityClassifier:
    """Co-train on materialized `build_feature_views` output, stopping early if no confident pseudo-labels remain."""
    valid_labels = store(_drop_conflicting_labels(labels, config.label))
    sampled_labels = (
        valid_labels.join(views, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.max_labelled)
    )
    sample = _collect_features(views, sampled_labels)
    y_true = sample["label"].to_numpy()
    positive_rate = (y_true.sum() + 1) / (len(y_true) + 2)
    prior = _logit(positive_rate)
    pseudo_labelled_ids = {view: [] for view in VIEW_DIMENSIONS}
    if min(y_true.sum(), (~y_true).sum()) < 2:
        intercept_only = {
            view: np.append(np.zeros(dim), prior)
            for view, dim in VIEW_DIMENSIONS.items()
        }
        return QualityClassifier(
            intercept_only, prior, dict.fromkeys(pseudo_labelled_ids, 0)
        )

    is_held_out = np.zeros(len(y_true), bool)
    is_held_out[
        np.concatenate([np.flatnonzero(y_true)[::4], np.flatnonzero(~y_true)[::4]])
    ] = True
    calibration_set = sample.filter(is_held_out)
    train_sets = dict.fromkeys(VIEW_DIMENSIONS, sample.filter(~is_held_out))

    def fit_views() -> dict[str, np.ndarray]:
        return {
            view: _fit_view(
                _to_examples(rows, view), _to_examples(calibration_set, view)
            )
            for view, rows in train_sets.items()
        }

    weights = fit_views()
    for _ in range(config.rounds):
        unlabelled = store(
            skew_join(
                _log_odds_by_view(views, weights), valid_labels, ["doc_id"], "left_anti"
            )
        )
        pseudo_labels = _collect_features(
            views,
            _select_pseudo_labels(
                unlabelled, pseudo_labelled_ids, positive_rate, config
            ),
        )
        if not pseudo_labels.num_rows:
            break
        for student in VIEW_DIMENSIONS:
            new_examples = pseudo_labels.filter(pc.field("pupil") == student).select(
                sample.column_names
            )
            train_sets[student] = pa.concat_tables(
                [train_sets[student], new_examples], promote_options="default"
            )
            pseudo_labelled_ids[student] += new_examples["doc_id"].to_pylist()
        weights = fit_views()
    return QualityClassifier(
        weights, prior, {view: len(ids) for view, ids in pseudo_labelled_ids.items()}
    )


def classify(
    views: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Score the output of `build_feature_views`, which may include documents not seen in training."""

    def sigmoid(log_odds: Column) -> Column:
        return 1 / (1 + F.exp(-log_odds))

    combined_score = sigmoid(F.col("content") + F.col("metadata") - classifier.prior)
    return _log_odds_by_view(views, classifier.weights).select(
        "doc_id",
        (combined_score >= threshold).alias("kept"),
        combined_score.alias("quality_score"),
        *[sigmoid(F.col(view)).alias(f"{view}_score") for view in VIEW_DIMENSIONS],
    )


def _drop_conflicting_labels(labels: DataFrame, label_col: str) -> DataFrame:
    label = F.col(label_col).cast("int") > 0
    by_doc = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    consensus = by_doc.agg(
        F.when(F.min(label) == F.max(label), F.min(label)).alias("label")
    )
    return consensus.dropna()


def _select_pseudo_labels(
    log_odds: DataFrame,
    pseudo_labelled_ids: dict[str, list[int]],
    positive_rate: float,
    config: CoTrainingConfig,
) -> DataFrame:
    """Select each view's most confident new pseudo-labels for the other, with quotas matching the class balance."""
    pseudo_labels = []
    for teacher, student in zip(VIEW_DIMENSIONS, reversed(VIEW_DIMENSIONS)):
        # Use a SQL string because `isin` makes one JVM call per value.
        seen = (
            F.expr(f"doc_id IN ({','.join(map(str, pseudo_labelled_ids[student]))})")
            if pseudo_labelled_ids[student]
            else F.isnull("doc_id")
        )
        for label, class_fraction in (
            (True, positive_rate),
            (False, 1 - positive_rate),
        ):
            margin = F.col(teacher) if label else -F.col(teacher)
            candidates = log_odds.filter(~seen & (margin >= _logit(config.confidence)))
            top_candidates = candidates.orderBy(margin.desc(), "doc_id").limit(
                ceil(config.growth * class_fraction)
            )
            pseudo_labels.append(
                top_candidates.select(
                    "doc_id", F.lit(label).alias("label"), F.lit(student).alias("pupil")
                )
            )
    return union_all(pseudo_labels)


def _collect_features(views: DataFrame, labels: DataFrame) -> pa.Table:
    """Collect one feature row per row of `labels` in deterministic order. Callers must limit the size of `labels`."""
    grouped = views.join(F.broadcast(labels), "doc_id").groupBy(*labels.columns)
    table = grouped.agg(
        *[F.min(view).alias(view) for view in VIEW_DIMENSIONS]
    ).toArrow()
    return table.sort_by([(name, "ascending") for name in labels.columns])


def _log_odds_by_view(views: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = {
                view: _unpack_features(batch[view], view) @ coef[:-1] + coef[-1]
                for view, coef in weights.items()
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **scores})

    return views.mapInArrow(
        score_batches, "doc_id long, content double, metadata double"
    )


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


def _unpack_features(packed: pa.Array, view: str) -> np.ndarray:
    return (
        flatten_bytes(packed)[0]
        .view(np.float16)
        .reshape(-1, VIEW_DIMENSIONS[view])
        .astype(np.float64)
    )


def _to_examples(table: pa.Table, view: str) -> _LabelledExamples:
    return _LabelledExamples(
        _unpack_features(table[view].combine_chunks(), view), table["label"].to_numpy()
    )


def _fit_view(
    train_set: _LabelledExamples, calibration_set: _LabelledExamples
) -> np.ndarray:
    """Fit a logistic regression and calibrate it on held-out rows with Platt scaling (Platt, 1999)."""
    weights = _fit_logistic_regression(
        train_set.features, train_set.labels, penalty=0.1
    )
    n_positive = calibration_set.labels.sum()
    n_negative = (~calibration_set.labels).sum()
    targets = np.where(
        calibration_set.labels,
        (n_positive + 1) / (n_positive + 2),
        1 / (n_negative + 2),
    )
    slope, intercept = _fit_logistic_regression(
        calibration_set.features @ weights[:-1, None], targets, penalty=1e-3
    )
    return np.append(slope * weights[:-1], intercept)


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit using Newton's method with backtracking line search. The intercept is last and almost unregularized."""
    design = np.column_stack([features, np.ones(len(features))])
    penalties = np.append(np.full(features.shape[1], penalty), 1e-6)

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    while True:
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (predicted - targets) + penalties * weights
        weighted_design = design * np.sqrt(predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalties), gradient
        )
        while gradient @ step > 1e-4 and loss(weights - step) >= loss(weights):
            step /= 2
        if gradient @ step <= 1e-4:
            return weights
        weights = weights - step


def _extract_views(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def pack_features(features: np.ndarray) -> pa.Array:
        return to_binary_array(
            features.astype(np.float16).ravel(),
            np.arange(len(features) + 1) * features.shape[1],
        )

    for chunk in iter_text_chunks(batches):
        content, n_words = _content_features(chunk["text"])
        metadata = _metadata_features(chunk, n_words)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "content": pack_features(content),
                "metadata": pack_features(metadata),
            }
        )


def _content_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the content features and word count of each text.

    Features are the square roots of the relative frequencies of hashed words, bytes (one bin per ASCII value and one
    for all others) and three kinds of word repetition.
    """
    words = split_words(pc.ascii_lower(texts))
    n_texts = len(texts)
    buckets = (
        np.fromiter(
            map(zlib.crc32, words.vocabulary.cast(pa.binary()).to_pylist()), np.int64
        )
        % WORD_BUCKETS
    )
    word_counts = np.bincount(
        words.rows * WORD_BUCKETS + buckets[words.ids], minlength=n_texts * WORD_BUCKETS
    )
    word_counts = word_counts.reshape(n_texts, WORD_BUCKETS)

    text_word_keys = words.rows * len(words.vocabulary) + words.ids
    n_distinct = np.bincount(
        pc.unique(text_word_keys).to_numpy() // max(len(words.vocabulary), 1),
        minlength=n_texts,
    )
    n_adjacent_repeats = np.bincount(
        words.rows[1:][text_word_keys[1:] == text_word_keys[:-1]], minlength=n_texts
    )
    word_counts = np.column_stack(
        [
            word_counts,
            word_counts.max(axis=1),
            words.per_text - n_distinct,
            n_adjacent_repeats,
        ]
    )

    data, offsets = flatten_bytes(texts)
    byte_counts = np.array(
        [
            np.bincount(text, minlength=129)
            for text in np.split(data.clip(max=128), offsets[1:-1])
        ]
    )
    frequencies = [
        word_counts / words.per_text.clip(min=1)[:, None],
        byte_counts / np.diff(offsets).clip(min=1)[:, None],
    ]
    return np.sqrt(np.hstack(frequencies)), words.per_text


def _metadata_features(chunk: pa.RecordBatch, n_words: np.ndarray) -> np.ndarray:
    texts = chunk["text"]
    n_bytes = pc.binary_length(texts).to_numpy()
    compressed_sizes = np.array(
        [len(zlib.compress(text, 1)) for text in texts.cast(pa.binary()).to_pylist()]
    )
    metrics = {
        "bytes": n_bytes,
        "bytes_per_line": n_bytes / (pc.count_substring(texts, "\n").to_numpy() + 1),
        "bytes_per_word": n_bytes / n_words.clip(min=1),
        "bytes_per_character": n_bytes / pc.utf8_length(texts).to_numpy().clip(min=1),
        "compressed_share": compressed_sizes / n_bytes.clip(min=1),
    }
    category_features = np.zeros((chunk.num_rows, CATEGORY_BUCKETS), bool)
    np.put_along_axis(
        category_features,
        chunk["categories"].flatten().to_numpy().reshape(chunk.num_rows, -1),
        True,
        axis=1,
    )
    bin_features = [
        metrics[name][:, None] > METADATA_BIN_EDGES[name] for name in METADATA_BIN_EDGES
    ]
    # Scale to roughly the magnitude of the content features so both views can use the same L2 penalty.
    return np.hstack([category_features, *bin_features]) / 4
