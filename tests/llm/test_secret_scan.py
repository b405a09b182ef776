"""Check secret spans against Python regexes and the detection rates of the randomness tests. All credentials are fake."""

import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from motorbook.llm.secret_scan import randomness_scores, find_secrets, redact_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_doc_id, make_documents_df, prose
from tests.support import assert_same_rows, get_final_plan

HEX = string.digits + "abcdef"
BASE32 = string.ascii_uppercase + "234567"
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def key(seed: object, alphabet: str, length: int) -> str:
    return "".join(random.Random(str(seed)).choices(alphabet, k=length))


def find_pattern_spans(text: str | None) -> list[tuple]:
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def collect_random_spans(spark, texts: list[str], **options) -> list[list[dict]]:
    rows = index_by_doc_id(find_secrets(make_documents_df(spark, texts), **options))
    return [
        [span for span in rows[doc_id]["secrets"] if span["kind"] == "random"]
        for doc_id in range(len(texts))
    ]


def test_pattern_match_spans_use_code_point_offsets(either_mode):
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "secret",
        "ſecret",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "x-y",
        "AKIA",
    ]
    fragments += [
        "12345678",
        "TESTTESTTEST",
        "0123456789abcdef",
        "token=",
        "secret : '",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=30)) for seed in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret: 12345678",
        "a" * 31,
        prose(1, 50_000) + " 😀 token=12345678" * 1000,
    ]
    actual = index_by_doc_id(find_secrets(make_documents_df(either_mode, texts)))
    for doc_id, text in enumerate(texts):
        spans = [
            (span["kind"], span["start"], span["end"])
            for span in actual[doc_id]["secrets"]
        ]
        assert [span for span in spans if span[0] != "random"] == find_pattern_spans(
            text
        )


def test_randomness_scores_match_reference_formulas(spark):
    tokens = [
        *[key(1, HEX, length) for length in (40, 1024, 1025, 3000)],
        HEX * 2,
        "0f" * 12,
        "7" * 20,
    ]
    df = spark.createDataFrame(pa.table({"token": tokens}))
    for token, scores in df.select(
        "token", randomness_scores(F.col("token"), F.lit(HEX))
    ).collect():
        values, counts, n_pairs = (
            [int(digit, 16) - 7.5 for digit in token],
            Counter(token),
            len(token) - 1,
        )
        chi_squared = sum(
            (counts[digit] - len(token) / 16) ** 2 / (len(token) / 16) for digit in HEX
        )
        zero_crossings = sum(
            left * right < 0 for left, right in zip(values, values[1:])
        )
        assert tuple(scores) == pytest.approx(
            (
                ((chi_squared / 15) ** (1 / 3) - 1 + 2 / 135) / math.sqrt(2 / 135),
                (zero_crossings - n_pairs / 2) / math.sqrt(n_pairs / 4),
                sum(left * right for left, right in zip(values, values[1:]))
                / 21.25
                / math.sqrt(n_pairs),
            )
        )


@pytest.mark.parametrize(
    ("encoding", "alphabet"),
    [
        ("hex", HEX.upper()),
        ("base32", BASE32),
        ("base62", BASE62),
        ("base64", BASE62 + "+/"),
    ],
)
def test_detects_standalone_keys_and_their_encoding(spark, encoding, alphabet):
    detected = [
        spans[0]
        for spans in collect_random_spans(
            spark, [f"é {key(n, alphabet, 40)}." for n in range(200)]
        )
        if spans
    ]
    assert len(detected) >= 194 and {
        (span["start"], span["end"]) for span in detected
    } == {(2, 42)}
    assert (
        Counter(span["encoding"] for span in detected).most_common(1)[0][0] == encoding
    )


@pytest.mark.parametrize(
    ("prefix", "alphabet", "length", "least"),
    [
        ("KEY_", HEX.upper(), 40, 194),
        ("key-", string.digits + string.ascii_lowercase, 32, 160),
        ("", string.ascii_lowercase, 32, 160),
        ("", string.ascii_uppercase, 40, 180),
    ],
)
def test_redacts_prefixed_and_alphabetic_keys(spark, prefix, alphabet, length, least):
    docs = make_documents_df(
        spark, [f"é {prefix}{key(n, alphabet, length)}." for n in range(200)]
    )
    text_counts = Counter(row["text"] for row in redact_secrets(docs, "#").collect())
    assert sum(text_counts[text] for text in {"é #.", f"é {prefix}#."}) >= least


def test_does_not_flag_identifiers_paths_or_regular_sequences(spark):
    benign_texts = [
        "AbstractSingletonProxyFactoryBean getElementsByTagNameAndAttribute ConcurrentModificationException",
        "Donaudampfschifffahrtsgesellschaft internationalizations test_that_the_reader_keeps_its_place",
        "/usr/local/share/applications/editor 2024-01-15-release-notes-and-errata MAXIMUM_NUMBER_OF_RETRIES",
        f"{BASE62} {'ab12' * 10} {'-' * 40} 10000000000000000000000 {'x' * 100_000}",
    ]
    assert collect_random_spans(spark, benign_texts) == [[]] * 4


def test_false_discovery_rate_control_tightens_threshold_with_many_candidates(spark):
    text = " ".join(
        [key(length, BASE62, length) for length in range(20, 32)]
        + ["internationalizations"] * 40
    )
    [candidates], [detected] = collect_random_spans(
        spark, [text], false_discovery_rate=1.0
    ), collect_random_spans(spark, [text])
    p_values = sorted(span["p_value"] for span in candidates)
    cutoff = max(p for rank, p in enumerate(p_values, 1) if p <= 0.05 * rank / 52)
    assert len(candidates) == 52 and detected == [
        span for span in candidates if span["p_value"] <= cutoff
    ]
    assert 0 < len(detected) < sum(p <= 0.05 for p in p_values)


def test_redaction_replaces_only_secret_values(either_mode):
    digest = key(1, HEX, 40)
    expected_by_input = {
        f'😀 token = "{digest}"\ufeff and {key(2, BASE62, 48)}\ufeff': '😀 token = "#"\ufeff and #\ufeff',
        digest: "#",
        f"{digest}AKIA{'TEST' * 4} é": "# é",
        "password: hunter-two; " * 500: "password: #; " * 500,
        "password: short": "password: short",
        "": "",
        None: None,
    }
    docs = make_documents_df(
        either_mode,
        [
            *expected_by_input,
            {"doc_id": 1, "text": digest},
            {"doc_id": None, "text": digest},
        ],
    )
    redacted = redact_secrets(docs, "#")
    assert_same_rows(
        redacted.select("doc_id", "text"),
        [*enumerate(expected_by_input.values()), (1, "#"), (None, "#")],
    )
    assert_same_rows(redacted.drop("text"), docs.drop("text"))


def test_scan_uses_no_python_udfs_or_shuffles(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    for df in (find_secrets(docs), redact_secrets(docs)):
        assert not re.search("Python|Arrow|Pandas|Exchange", get_final_plan(df))
    assert find_secrets(make_documents_df(spark, [])).isEmpty()
