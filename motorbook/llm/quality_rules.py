"""Rule-based quality filtering that compares a document's character and word distributions to its language profile.

Profiles are built from the corpus itself: the median share of each character class, which is robust to outliers, and
the frequencies of the most common words. Documents are compared to both using Jensen-Shannon distance. Short texts
are noisier, so the thresholds are widened by the sampling error for the document's length.
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorbook.llm.batches import (
    TokenizedTexts,
    find_run_starts,
    split_words,
    iter_text_chunks,
)
from motorbook.llm.corpus import store, select_texts
from motorbook.operators.joins import skew_join
from motorbook.operators.ordered import top_per_group

# Characters are classified by explicit listing first, then by Unicode category, falling back to "other".
EXPLICIT_CHAR_CLASSES = {"space": " \t\n\v\f\r", "markup": "#*$%&|<>", "pause": ".,"}
UNICODE_CATEGORY_CLASSES = {
    "Lu": "upper",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}
CHAR_CLASSES = [
    *EXPLICIT_CHAR_CLASSES,
    *dict.fromkeys(UNICODE_CATEGORY_CLASSES.values()),
    "other",
]

_WORD_TRIM_CHARS = ".,;:!?\"'()"
_OUTPUT_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, character_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Squared distance thresholds are widened by `noise` times the expected squared sampling error.

    A text with none of its language's common words has a word distance of only about 0.39. The widened word threshold
    must stay below that at `min_words` (the defaults give 0.37), or short word lists and foreign texts will all pass.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_character_distance: float = 0.16
    max_word_distance: float = 0.3
    noise: float = 0.5
    common_words: int = 24
    min_reference_documents: int = 10


def evaluate_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Compute quality metrics for each row (`doc_id`, `text`, `lang`) and apply the rules.

    - `n_words`, `word_chars`: number of words, split on ASCII whitespace, and their total code points.
    - `n_symbols`: markup characters. `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.
    - `base_failed`: too few words or too many repeated words, so null and empty texts always fail.
    - `character_distance`, `word_distance`: from 0 to 1; null if there is no profile or the text has no words.
    - `kept`: passes the base rules and both distance checks. Values exactly at a threshold pass.

    `references` defaults to `build_language_profiles` over all input rows. If the language is null or has too few
    documents, the pooled character profile of all languages is used and the word check is skipped. Long texts are
    not truncated. Rows with null or duplicate ids are evaluated independently, other columns are ignored, and empty
    input gives an empty result.
    """
    texts = select_texts(docs, F.col("lang").cast("string").alias("lang"))
    references = store(
        build_language_profiles(texts, rules) if references is None else references
    )
    pooled = [row["class_shares"] for row in references.where(F.isnull("lang")).take(1)]
    evaluate = partial(
        _evaluate_batches,
        rules=rules,
        classes=_build_char_class_table(),
        pooled=next(iter(pooled), None),
    )
    return skew_join(texts, references, ["lang"]).mapInArrow(evaluate, _OUTPUT_SCHEMA)


def build_language_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a profile per `lang` with its `class_shares`, most common `words` and `word_shares`.

    The last entry of `word_shares` covers all other words. Every document with at least `min_words` words is
    included. The row with a null language holds the class shares pooled across all languages.
    """
    count_stats = partial(
        _count_profile_stats,
        min_words=rules.min_words,
        classes=_build_char_class_table(),
    )
    texts = select_texts(docs, F.col("lang").cast("string").alias("lang"))
    counts = texts.mapInArrow(
        count_stats, "lang string, word string, class int, permille int, count long"
    )
    counts = store(
        counts.groupBy("lang", "word", "class", "permille").agg(
            F.sum("count").alias("count")
        )
    )

    shares = counts.where(F.col("class").isNotNull())
    shares = shares.withColumn(
        "lang", F.explode(F.array_distinct(F.array("lang", F.lit(None))))
    )
    medians = shares.groupBy("lang", "class").agg(
        (F.percentile("permille", 0.5, F.col("count")) / 1000).alias("share"),
        F.sum("count").alias("documents"),
    )
    char_profiles = (
        medians.where(F.col("documents") >= rules.min_reference_documents)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("class", "share")))["share"].alias(
                "class_shares"
            )
        )
    )

    word_counts = counts.where(F.isnull("class") & F.col("lang").isNotNull())
    sort_order = [F.desc("count"), F.asc("word")]
    top_words = top_per_group(
        word_counts.dropna(subset="word"), ["lang"], sort_order, rules.common_words
    )
    word_lists = top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("word", "count"))).alias("common")
    )
    other_count = F.aggregate(
        "common.count", F.col("total"), lambda acc, count: acc - count
    )
    word_profiles = word_lists.join(
        word_counts.groupBy("lang").agg(F.sum("count").alias("total")), "lang"
    ).select(
        "lang",
        F.col("common.word").alias("words"),
        F.transform(
            F.array_append("common.count", other_count),
            lambda count: count / F.col("total"),
        ).alias("word_shares"),
    )
    return char_profiles.join(word_profiles, "lang", "left")


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance from each row of `counts` to `reference`, or NaN for all-zero rows."""
    with np.errstate(invalid="ignore", divide="ignore"):
        p = counts / counts.sum(axis=1, keepdims=True)
        q = reference / reference.sum()
        terms = [
            np.where(probs == 0, 0, probs * np.log2(2 * probs / (p + q)))
            for probs in (p, q)
        ]
    return np.sqrt((sum(terms).sum(axis=1) / 2).clip(min=0))


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class index."""
    encoded = pa.array(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    ).dictionary_encode()
    categories = encoded.dictionary.to_pylist()
    names = [
        UNICODE_CATEGORY_CLASSES.get(category)
        or UNICODE_CATEGORY_CLASSES.get(category[0], "other")
        for category in categories
    ]
    table = np.array([CHAR_CLASSES.index(name) for name in names], np.uint8)[
        encoded.indices.to_numpy()
    ]
    for name, characters in EXPLICIT_CHAR_CLASSES.items():
        table[[*map(ord, characters)]] = CHAR_CLASSES.index(name)
    return table


def _split_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        codes = (
            chunk["lang"].dictionary_encode(null_encoding="encode").indices.to_numpy()
        )
        order = np.argsort(codes, kind="stable")
        yield from map(chunk.take, np.split(order, find_run_starts(codes[order])[1:]))


def _count_char_classes(texts: list[str], classes: np.ndarray) -> np.ndarray:
    code_points = (np.frombuffer(text.encode("utf-32-le"), "<u4") for text in texts)
    return np.array(
        [
            np.bincount(classes.take(points), minlength=len(CHAR_CLASSES))
            for points in code_points
        ]
    )


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    """Lowercase words and trim surrounding punctuation, returning null for non-alphabetic results."""
    normalized = pc.utf8_lower(pc.ascii_trim(vocabulary, _WORD_TRIM_CHARS))
    return pc.if_else(pc.utf8_is_alpha(normalized), normalized, None)


def _count_profile_stats(
    batches: Iterable[pa.RecordBatch], min_words: int, classes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield two kinds of partial counts: occurrences per word, and documents per character class and share."""

    def build_batch(
        lang: pa.Scalar, counts: pa.Array, **keys: pa.Array
    ) -> pa.RecordBatch:
        key_types = {"word": pa.string(), "class": pa.int32(), "permille": pa.int32()}
        columns = {
            name: keys.get(name, pa.nulls(len(counts))).cast(dtype)
            for name, dtype in key_types.items()
        }
        return pa.record_batch(
            {"lang": pa.repeat(lang, len(counts)), **columns, "count": counts}
        )

    for chunk in _split_by_language(batches):
        words = split_words(chunk["text"])
        has_min_words = words.per_text >= max(min_words, 1)
        normalized = _normalize_words(words.vocabulary).dictionary_encode(
            null_encoding="encode"
        )
        counts = np.bincount(
            normalized.indices.to_numpy()[words.ids[has_min_words[words.rows]]]
        )
        observed_ids = np.flatnonzero(counts)
        yield build_batch(
            chunk["lang"][0],
            pa.array(counts[observed_ids]),
            word=normalized.dictionary.take(observed_ids),
        )

        class_counts = _count_char_classes(chunk["text"].to_pylist(), classes)[
            has_min_words
        ]
        permille = np.rint(
            1000 * class_counts / class_counts.sum(axis=1, keepdims=True)
        ).astype(np.int64)
        bins, counts = np.unique(
            permille * len(CHAR_CLASSES) + np.arange(len(CHAR_CLASSES)),
            return_counts=True,
        )
        keys = {
            "class": pa.array(bins % len(CHAR_CLASSES)),
            "permille": pa.array(bins // len(CHAR_CLASSES)),
        }
        yield build_batch(chunk["lang"][0], pa.array(counts), **keys)


def _evaluate_batches(
    batches: Iterable[pa.RecordBatch],
    rules: QualityRules,
    classes: np.ndarray,
    pooled: list[float] | None,
) -> Iterator[pa.RecordBatch]:
    for chunk in _split_by_language(batches):
        [profile] = (
            chunk.select(["class_shares", "words", "word_shares"])
            .slice(0, 1)
            .to_pylist()
        )
        texts = chunk["text"].to_pylist()
        words = split_words(chunk["text"])
        class_counts = _count_char_classes(texts, classes)
        word_counts = _count_common_words(words, profile["words"] or [])
        n_repeated = _count_repeated_words(words)
        base_failed = words.per_text < rules.min_words
        base_failed |= 100 * n_repeated > rules.max_repeated_percent * words.per_text

        # Characters within a word are not independent, so the word count is the sample size for both histograms.
        tolerance = rules.noise / (8 * np.log(2) * words.per_text.clip(min=1))
        class_shares = profile["class_shares"] or pooled
        character_distance, is_char_outlier = _compare_to_profile(
            class_counts, class_shares, rules.max_character_distance, tolerance
        )
        word_distance, is_word_outlier = _compare_to_profile(
            word_counts, profile["word_shares"], rules.max_word_distance, tolerance
        )
        columns = {
            "doc_id": chunk["doc_id"],
            "n_words": words.per_text,
            "word_chars": class_counts.sum(axis=1)
            - class_counts[:, CHAR_CLASSES.index("space")],
            "n_symbols": class_counts[:, CHAR_CLASSES.index("markup")],
            "n_dup_lines": pa.array(map(_count_duplicate_lines, texts), pa.int64()),
            "n_repeat_words": n_repeated,
            "base_failed": base_failed,
            "kept": ~(base_failed | is_char_outlier | is_word_outlier),
            "character_distance": character_distance,
            "word_distance": word_distance,
        }
        yield pa.record_batch(columns)


def _compare_to_profile(
    counts: np.ndarray, profile: list[float] | None, limit: float, tolerance: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return distances and an outlier mask. The squared `limit` is widened by `tolerance` per degree of freedom."""
    distance = (
        jensen_shannon_distance(counts, np.array(profile))
        if profile
        else np.full(len(counts), np.nan)
    )
    return pa.array(
        distance, from_pandas=True
    ), distance**2 > limit**2 + tolerance * (counts.shape[1] - 1)


def _count_common_words(words: TokenizedTexts, common: list[str]) -> np.ndarray:
    bins = pc.index_in(
        _normalize_words(words.vocabulary), value_set=pa.array(common, pa.string())
    ).fill_null(len(common))
    n_texts = len(words.per_text)
    n_bins = len(common) + 1
    return np.bincount(
        words.rows * n_bins + bins.to_numpy()[words.ids], minlength=n_texts * n_bins
    ).reshape(n_texts, n_bins)


def _count_duplicate_lines(text: str) -> int:
    lines = [
        line for line in text.split("\n") if line.strip(EXPLICIT_CHAR_CLASSES["space"])
    ]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    trigram_starts = np.flatnonzero(words.rows[:-2] == words.rows[2:])
    # Dictionary-encode after each word to keep the keys collision-free and within 64 bits.
    keys = words.rows[trigram_starts]
    for offset in range(3):
        composite_keys = pa.array(
            keys * len(words.vocabulary) + words.ids[trigram_starts + offset]
        )
        keys = composite_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[trigram_starts[np.bincount(keys)[keys] > 1, None] + np.arange(3)] = True
    return np.bincount(words.rows[is_repeated], minlength=len(words.per_text))
