"""Detect licences by matching digests of canonicalized text, using only built-in Spark functions.

Canonicalization follows the SPDX matching guidelines: it ignores case, punctuation, whitespace, list numbers, copyright
lines and equivalent spellings. Any other edit changes the digest, so a match means the licence terms are unmodified.
"""

import json
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorbook.llm.corpus import select_texts, text_or_empty
from motorbook.llm.expressions import let, prefix_scan
from motorbook.llm.licence_texts import iter_known_texts
from motorbook.operators.frames import with_column_no_pushdown
from motorbook.operators.joins import skew_join

# Maps equivalent spellings and word stems to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analys": "analyz",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https:": "http:",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Comment markers and indentation allowed at the start of a line.
_LINE_PREFIX = r"[^\p{L}\p{N}\n(©]*+"
_RIGHTS_RESERVED = rf"(?:\n{_LINE_PREFIX}all rights reserved\.?)?"
_COPYRIGHT_LINE = r"(?:copyright[ :]*+(?:\(c\)|©|\d{4}|[<\[{](?:year|yyyy))|©|\(c\) *+(?:\d{4}|copyright))[^\n]*+"
_LIST_NUMBER = r"\(?\d{1,2}[.)](?= )"
_IGNORED = (
    rf"(?md)^{_LINE_PREFIX}(?:{_COPYRIGHT_LINE}{_RIGHTS_RESERVED}|{_LIST_NUMBER})"
)

# Number of trailing characters of a licence text used to find candidate end offsets in a document.
_SUFFIX_LENGTH = 32


def scan_licences(
    docs: DataFrame, known_licences: DataFrame | None = None
) -> DataFrame:
    """Match each document's full text, paragraphs and lines against the known licences.

    A multi-line licence is also detected when embedded in other text, regardless of its paragraph breaks. It must
    start a line and end a paragraph, since words appended to its last paragraph change the terms.

    `known_licences` has `licence` and `text` columns and defaults to `load_built_in_licences`. The result has
    `doc_id`, the `digest` of the canonical text, the `licence` matching the full text (null if none), the sorted
    `licences` matched at any level, and `has_licence`.

    Null and empty texts never match, and long texts are not truncated. If several licences share a text, `licence`
    is the first by name. Rows are deduplicated by id (including null) and canonical text. Other columns are
    ignored, and empty input gives an empty result. Only digests are shuffled, never document text.
    """
    licence_texts = (
        load_built_in_licences(docs.sparkSession)
        if known_licences is None
        else known_licences
    )
    digests = compute_licence_digests(licence_texts)
    # Broadcast the built-in table, a fixed set of a few thousand digests. For custom tables, Spark decides by size.
    digests = F.broadcast(digests) if known_licences is None else digests

    lines = with_column_no_pushdown(
        select_texts(docs), "lines", canonicalize_lines(F.col("text"))
    )
    lines = with_column_no_pushdown(lines, "whole", _hash_lines(F.col("lines")))
    paragraphs = F.when(
        F.col("lines").contains("\n\n"), F.split("lines", "\n\n")
    ).otherwise(F.array())
    segment_digests = F.transform(
        F.concat(paragraphs, F.split("lines", "\n")), _hash_lines
    )
    span_digests = _hash_candidate_spans(
        F.col("lines"), _build_suffix_lookup(licence_texts)
    )
    candidates = lines.select(
        "doc_id",
        "whole",
        F.explode(F.concat(F.array("whole"), segment_digests, span_digests)).alias(
            "digest"
        ),
    )

    is_full_text = F.col("digest") == F.col("whole")
    return (
        skew_join(candidates, digests, ["digest"])
        .filter(is_full_text | F.col("licence").isNotNull())
        .groupBy("doc_id", "whole")
        .agg(
            F.min(F.when(is_full_text, F.col("licence"))).alias("licence"),
            F.sort_array(F.collect_set("licence")).alias("licences"),
        )
        .withColumnRenamed("whole", "digest")
        .withColumn("has_licence", F.size("licences") > 0)
    )


def load_built_in_licences(spark: SparkSession) -> DataFrame:
    """Load the texts from `licence_texts` as `licence` and `text` rows. Union with the result to add your own."""
    licences_json = json.dumps(
        [{"licence": licence, "text": text} for licence, text in iter_known_texts()]
    )
    rows = F.from_json(
        F.lit(licences_json), "array<struct<licence: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def compute_licence_digests(known_licences: DataFrame) -> DataFrame:
    """Return distinct (`digest`, `licence`) pairs, excluding null names and empty canonical texts."""
    digests = known_licences.select(
        _hash_lines(canonicalize_lines(text_or_empty())).alias("digest"), "licence"
    )
    return digests.filter(
        F.col("licence").isNotNull() & (F.col("digest") != _hash_lines(F.lit("")))
    ).distinct()


def canonicalize_lines(text: Column) -> Column:
    """Normalize text to the lowercase letters and digits used for matching, preserving newlines."""
    text = F.regexp_replace(F.lower(text), _IGNORED, "")
    text = F.regexp_replace(text, r"copyright[^\p{L}\p{N}]++owner", "copyright holder")
    text = reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        text,
    )
    # Most removed characters are spaces, which are cheaper to strip without a regex.
    return F.regexp_replace(F.replace(text, F.lit(" ")), r"[^\p{L}\p{N}\n]+", "")


def _build_suffix_lookup(known_licences: DataFrame) -> Column:
    """Build a literal array of multi-line licence suffixes (`tail`) and the byte lengths of their texts (`sizes`)."""
    lines = with_column_no_pushdown(
        known_licences,
        "lines",
        F.btrim(canonicalize_lines(text_or_empty()), F.lit("\n")),
    )
    flat_texts = lines.filter(F.col("lines").contains("\n")).select(
        F.replace("lines", F.lit("\n")).alias("flat")
    )
    by_suffix = flat_texts.groupBy(F.right("flat", F.lit(_SUFFIX_LENGTH)).alias("tail"))
    entries = [
        row.asDict()
        for row in by_suffix.agg(
            F.collect_set(F.octet_length("flat")).alias("sizes")
        ).collect()
    ]
    return F.from_json(
        F.lit(json.dumps(entries)), "array<struct<tail: string, sizes: array<int>>>"
    )


def _hash_candidate_spans(lines: Column, suffix_lookup: Column) -> Column:
    """Hash each span of lines that ends a paragraph and matches the suffix and byte length of a known licence."""

    def boundary_offsets(separator: str) -> Column:
        sizes = F.transform(
            F.split(lines, separator),
            lambda part: F.octet_length(F.replace(part, F.lit("\n"))),
        )
        return F.array_distinct(
            prefix_scan(F.array_prepend(sizes, 0).cast("array<long>"), operator.add)
        )

    def hash_suffix_matches(text: Column, entry: Column) -> Column:
        def slice_before(end: Column, size: Column) -> Column:
            return F.substring(text["data"], (end - size + 1).cast("int"), size)

        def hash_spans_ending_at(end: Column) -> Column:
            sizes = F.filter(
                entry["sizes"],
                lambda size: F.array_contains(text["starts"], end - size),
            )
            return F.transform(sizes, lambda size: F.sha2(slice_before(end, size), 256))

        suffix = entry["tail"].cast("binary")
        return F.flatten(
            F.transform(
                F.filter(
                    text["ends"],
                    lambda end: slice_before(end, F.length(suffix)) == suffix,
                ),
                hash_spans_ending_at,
            )
        )

    def hash_spans(flat_text: Column) -> Column:
        matches = F.filter(
            suffix_lookup, lambda entry: flat_text.contains(entry["tail"])
        )
        indexed_text = F.struct(
            flat_text.cast("binary").alias("data"),
            boundary_offsets("\n").alias("starts"),
            boundary_offsets("\n\n").alias("ends"),
        )
        digests = let(
            indexed_text,
            lambda text: F.flatten(
                F.transform(matches, lambda entry: hash_suffix_matches(text, entry))
            ),
        )
        return F.when(F.size(matches) > 0, digests).otherwise(F.array())

    return let(F.replace(lines, F.lit("\n")), hash_spans)


def _hash_lines(lines: Column) -> Column:
    return F.sha2(F.replace(lines, F.lit("\n")), 256)
