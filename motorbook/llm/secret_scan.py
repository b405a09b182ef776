"""Detect and redact credentials using only built-in Spark functions and no shuffle.

Three regex patterns match well-known secret formats. Any other long token is a candidate for a battery of randomness
tests. Its encoding is the smallest alphabet that contains its characters, and its *deviation* is the largest of three
absolute z-scores: a chi-squared uniformity test over that alphabet, a runs test, and a serial-correlation test. These
barely separate words from keys in single-case alphabetic tokens, which get a fourth score for their bias towards
common letters. A key may have a prefix, so each long part of a token delimited by "-" or "_" is also a candidate,
with its own encoding.

A key has a deviation of about 1 at any length, while that of words, names and paths grows with length. A candidate's
p-value is therefore the probability that ordinary text of the same length and encoding would look as random. The
Benjamini-Hochberg procedure selects the secrets from each document's candidates.
"""

import codecs
import operator
import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorbook.llm.corpus import select_texts
from motorbook.llm.expressions import let, prefix_scan, total
from motorbook.operators.frames import with_column_no_pushdown

FALSE_DISCOVERY_RATE = 0.05
MIN_CANDIDATE_LENGTH = 20
MIN_ASSIGNED_LENGTH = 8
PLACEHOLDER = "[REDACTED]"

# Secret patterns by kind, in tie-break order. Group 2 of the assignment pattern captures the value.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
KINDS = [*PATTERNS, "random"]


class Encoding(NamedTuple):
    """A token alphabet. The deviation of ordinary text of length n is modelled as N(`separation` * sqrt(n), 1)."""

    name: str
    alphabet: str
    separation: float


# These 13 letters make up about 5/6 of the letters in West European words, giving a separation of about 2/3.
COMMON_LETTERS = "acdehilnorstu"
_ONE_CASE = [string.ascii_lowercase, string.ascii_uppercase]

# Ordered by alphabet size. Words use plain letters almost as uniformly as keys do, but omit most of a larger alphabet.
ENCODINGS = [
    Encoding("decimal", string.digits, 0.3),
    Encoding("hex", string.digits + "abcdef", 0.8),
    Encoding("hex", string.digits + "ABCDEF", 0.8),
    *[Encoding("letters", alphabet, 2 / 3) for alphabet in _ONE_CASE],
    Encoding("words", string.ascii_lowercase + "-_/", 0.35),
    Encoding("words", string.ascii_uppercase + "-_/", 0.35),
    Encoding("base32", string.ascii_uppercase + "234567", 0.75),
    Encoding("base36", string.digits + string.ascii_lowercase, 0.7),
    Encoding("base36", string.digits + string.ascii_uppercase, 0.7),
    Encoding("words", string.digits + string.ascii_lowercase + "-_/", 0.45),
    Encoding("words", string.digits + string.ascii_uppercase + "-_/", 0.45),
    Encoding("letters", string.ascii_uppercase + string.ascii_lowercase, 0.7),
    Encoding(
        "base62", string.digits + string.ascii_uppercase + string.ascii_lowercase, 0.85
    ),
    Encoding(
        "base64",
        string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
        0.8,
    ),
    Encoding(
        "base64url",
        string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
        0.8,
    ),
    Encoding(
        "words",
        string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/-_",
        0.6,
    ),
]

# A token whose deviation approaches this cap is not a key, regardless of its length.
MAX_EXPECTED_DEVIATION = 6.0

_BLOCK_SYMBOLS = 1024


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return `doc_id` and the detected `secrets` for each row; see `secret_spans`.

    Null and empty texts have no secrets, and texts are never truncated. Rows with null or duplicate ids are scanned
    independently, other columns are ignored, and empty input gives an empty result.
    """
    return with_column_no_pushdown(
        select_texts(docs), "secrets", secret_spans(F.col("text"), false_discovery_rate)
    ).drop("text")


def redact_secrets(
    docs: DataFrame,
    placeholder: str = PLACEHOLDER,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each secret in `text` with `placeholder`, preserving all rows and columns. Null text stays null.

    Overlapping or adjacent secrets are merged into one placeholder. For assignments, only the value is redacted.
    """

    def redact(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0, _redact_spans(F.col("text"), spans, placeholder)
        ).otherwise(F.col("text"))

    return docs.withColumn(
        "text", let(secret_spans(F.col("text"), false_discovery_rate), redact)
    )


def secret_spans(
    text: Column, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> Column:
    """Return the secret spans in `text`, sorted by start and then by kind. Spans of different kinds may overlap.

    Each span has a `kind`, a `start` and exclusive `end` in code points, and a `value_start` that skips an
    assignment's name. Spans of kind "random" also have an `encoding` and a `p_value`.
    """
    assignments = _map_regex_matches(text, PATTERNS["assign"], _assignment_span)
    candidates = _map_regex_matches(
        text,
        rf"[A-Za-z0-9+/_-]{{{MIN_CANDIDATE_LENGTH},}}={{0,2}}",
        _score_token_and_parts,
    )
    spans = F.concat(
        F.filter(
            assignments,
            lambda span: span["end"] - span["value_start"] >= MIN_ASSIGNED_LENGTH,
        ),
        _map_regex_matches(
            text,
            PATTERNS["access"],
            lambda match, end: _build_span("access", match, end),
        ),
        _map_regex_matches(
            text, PATTERNS["hex"], lambda match, end: _build_span("hex", match, end)
        ),
        let(
            candidates,
            lambda scored: _select_significant_spans(scored, false_discovery_rate),
        ),
    )
    return F.transform(F.sort_array(spans), lambda span: span.dropFields("rank"))


def randomness_scores(token: Column, alphabet: Column) -> Column:
    """Compute the `uniformity`, `runs` and `serial` z-scores, each approximately standard normal for a random token."""
    length = F.length(token).cast("double")
    alphabet_size = F.length(alphabet).cast("double")

    def squared_count(symbol: Column) -> Column:
        return F.pow(length - F.length(F.replace(token, symbol)), 2)

    # The Wilson-Hilferty cube-root transform makes the chi-squared statistic approximately normal.
    chi_squared = (
        total(F.transform(F.split(alphabet, ""), squared_count))
        * alphabet_size
        / length
        - length
    )
    variance = 2 / (9 * (alphabet_size - 1))
    uniformity = (F.cbrt(chi_squared / (alphabet_size - 1)) - 1 + variance) / F.sqrt(
        variance
    )

    def build_scores(sums: Column) -> Column:
        runs = sums[0] / F.sqrt(length - 1)
        serial = (
            sums[1] / F.sqrt(length - 1) / ((alphabet_size * alphabet_size - 1) / 12)
        )
        return F.struct(
            uniformity.alias("uniformity"), runs.alias("runs"), serial.alias("serial")
        )

    return let(
        let(token.cast("binary"), lambda data: _adjacent_pair_sums(data, alphabet)),
        build_scores,
    )


def _adjacent_pair_sums(token: Column, alphabet: Column) -> Column:
    """Compute the sums over adjacent symbol pairs for the runs and serial-correlation tests.

    The first adds 1 for a pair in different halves of the alphabet and -1 otherwise. The second adds the products
    of centred symbol values. A token may be an entire embedded file, so it is processed one block at a time.
    """

    def sum_block(centred: Column) -> Column:
        pairs = F.slice(centred, 1, F.size(centred) - 1), F.slice(
            centred, 2, F.size(centred) - 1
        )
        sign_changes = F.zip_with(
            *pairs,
            lambda left, right: F.when((left > 0) != (right > 0), 1.0).otherwise(-1.0),
        )
        return F.array(
            total(sign_changes),
            total(F.zip_with(*pairs, lambda left, right: left * right)),
        )

    def add_block(acc: Column, start: Column) -> Column:
        symbols = F.split(
            F.substring(token, start, _BLOCK_SYMBOLS + 1).cast("string"), ""
        )
        centred = F.transform(
            symbols,
            lambda symbol: F.instr(alphabet, symbol) - (F.length(alphabet) + 1) / 2,
        )
        return F.zip_with(
            acc, let(centred, sum_block), lambda left, right: left + right
        )

    starts = F.sequence(F.lit(1), F.length(token), F.lit(_BLOCK_SYMBOLS))
    return F.aggregate(starts, F.lit([0.0, 0.0]), add_block)


def _map_regex_matches(
    text: Column, pattern: str, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(match, end)` to each leftmost non-overlapping match.

    End offsets are the cumulative sum of match and gap lengths.
    """

    def map_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps,
            matches,
            lambda gap, match: (F.length(gap) + F.length(match)).cast("long"),
        )
        return F.when(
            F.size(matches) > 0,
            F.zip_with(matches, prefix_scan(lengths, operator.add), func),
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), map_matches)


def _build_span(kind: str, match: Column, end: Column, **overrides: Column) -> Column:
    start = end - F.length(match)
    fields = {
        "start": start,
        "rank": F.lit(KINDS.index(kind)),
        "end": end,
        "kind": F.lit(kind),
        "value_start": start,
    }
    fields |= {
        "encoding": F.lit(None).cast("string"),
        "p_value": F.lit(None).cast("double"),
    } | overrides
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _assignment_span(match: Column, end: Column) -> Column:
    return _build_span(
        "assign",
        match,
        end,
        value_start=end - F.length(F.regexp_extract(match, PATTERNS["assign"], 2)),
    )


def _score_token_and_parts(match: Column, end: Column) -> Column:
    """Return the scored span of the whole token, followed by those of its long parts."""

    def build_candidate(part: Column, relative_end: Column) -> Column:
        return F.struct(part.alias("match"), relative_end.cast("long").alias("end"))

    parts = _map_regex_matches(
        match, rf"[A-Za-z0-9+/]{{{MIN_CANDIDATE_LENGTH},}}={{0,2}}", build_candidate
    )
    candidates = F.concat(
        F.array(build_candidate(match, F.length(match))),
        F.when(match.rlike("[-_]"), parts).otherwise(F.array()),
    )
    return let(
        end - F.length(match),
        lambda start: F.transform(
            candidates,
            lambda candidate: _score_candidate(
                candidate["match"], start + candidate["end"]
            ),
        ),
    )


def _score_candidate(match: Column, end: Column) -> Column:
    def infer_encoding(token: Column) -> Column:
        encodings = [
            F.struct(
                *[F.lit(value).alias(name) for name, value in spec._asdict().items()]
            )
            for spec in ENCODINGS
        ]
        return F.filter(
            F.array(*encodings),
            lambda encoding: F.ltrim(token, encoding["alphabet"]) == "",
        )[0]

    def build_scored_span(token: Column, encoding: Column) -> Column:
        deviation = let(
            randomness_scores(token, encoding["alphabet"]),
            lambda scores: F.greatest(
                *[F.abs(scores[name]) for name in ("uniformity", "runs", "serial")]
            ),
        )
        deviation = F.greatest(
            deviation,
            F.when(encoding["alphabet"].isin(_ONE_CASE), _common_letter_score(token)),
        )
        expected = F.least(
            encoding["separation"] * F.sqrt(F.length(token)),
            F.lit(MAX_EXPECTED_DEVIATION),
        )
        return _build_span(
            "random",
            match,
            end,
            encoding=encoding["name"],
            p_value=let(deviation - expected, _normal_cdf),
        )

    return let(
        F.rtrim(match, F.lit("=")),
        lambda token: let(
            infer_encoding(token), lambda encoding: build_scored_span(token, encoding)
        ),
    )


def _common_letter_score(token: Column) -> Column:
    """Score the excess of common over uncommon letters, approximately standard normal for random letters."""
    uncommon_count = F.length(
        F.translate(token, COMMON_LETTERS + COMMON_LETTERS.upper(), "")
    )
    return (F.length(token) - 2.0 * uncommon_count) / F.sqrt(F.length(token))


def _normal_cdf(score: Column) -> Column:
    """Approximate the standard normal CDF to within 0.0002 (Bowling et al., 2009)."""
    return 1 / (1 + F.exp(-1.5976 * score - 0.07056 * F.pow(score, 3)))


def _select_significant_spans(candidates: Column, rate: float) -> Column:
    """Apply Benjamini-Hochberg, selecting each whole token if it is significant and otherwise its significant parts."""

    def find_cutoff(p_values: Column) -> Column:
        return F.array_max(
            F.filter(
                p_values, lambda p, rank: p * F.size(p_values) <= rate * (rank + 1)
            )
        )

    def select_spans(spans: Column, cutoff: Column) -> Column:
        significant = F.filter(spans, lambda span: span["p_value"] <= cutoff)
        return F.when(spans[0]["p_value"] <= cutoff, F.slice(spans, 1, 1)).otherwise(
            significant
        )

    cutoff_expr = let(F.sort_array(F.flatten(candidates)["p_value"]), find_cutoff)
    return let(
        cutoff_expr,
        lambda cutoff: F.flatten(
            F.transform(candidates, lambda spans: select_spans(spans, cutoff))
        ),
    )


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    def replace_ranges(utf32: Column, ranges: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            content = F.substring(
                utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), content), "UTF-32")

        starts = F.array_prepend(
            prefix_scan(ranges["end"], F.greatest), F.lit(0).cast("long")
        )
        ends = F.array_append(ranges["start"], F.length(text).cast("long") + 1)
        unredacted = F.zip_with(
            starts,
            ends,
            lambda start, end: F.when(
                (start < end) | (start == 0), slice_text(start, end)
            ),
        )
        return F.array_join(unredacted, placeholder)

    ranges = F.transform(
        spans,
        lambda span: F.struct(
            span["value_start"].alias("start"), span["end"].alias("end")
        ),
    )
    # UTF-32 uses four bytes per code point, so slicing doesn't need to scan from the start of the text.
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            F.sort_array(ranges),
            lambda sorted_ranges: replace_ranges(utf32, sorted_ranges),
        ),
    )
