"""Tests for licence detection: formatting is ignored, changed terms are not. All copyright holders are fictional."""

import re
import textwrap

import pyarrow as pa

from motorbook.llm.licence_texts import LICENCE_TEXTS, load_full_texts
from motorbook.llm.licences import scan_licences
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_doc_id, make_documents_df, prose
from tests.support import assert_same_rows, get_final_plan


def collect_licences(spark, texts) -> list[tuple]:
    rows = index_by_doc_id(scan_licences(make_documents_df(spark, texts)))
    return [
        (rows[doc_id]["licence"], rows[doc_id]["licences"])
        for doc_id in range(len(rows))
    ]


def make_format_variants(text: str) -> list[str]:
    respelled = (
        text.replace("icense", "icence")
        .replace(" and ", " & ")
        .replace("HOLDER", "\nOWNER")
    )
    rewrapped = "\n".join(
        textwrap.fill(paragraph, 50) for paragraph in text.split("\n\n")
    )
    return [
        text.upper().replace('"', "”").replace("\n", "\r\n"),
        f"Copyright (c) 2019-2024 Ana Example\n © Example Ltd\n\n{text}",
        respelled.replace("http:", "https:").replace(
            "acknowledgment", "acknowledgement"
        ),
        f"/*\n{textwrap.indent(rewrapped, ' * ')}\n */",
        re.sub(r"(?m)^\d\. ", "* ", text),
    ]


def test_matches_full_licence_regardless_of_formatting(spark):
    variants = [
        (licence, variant)
        for licence, text in LICENCE_TEXTS.items()
        for variant in make_format_variants(text)
    ]
    variants.append(
        (
            "MIT",
            f"The MIT License (MIT)\n\nCopyright <year> <holder>\n{LICENCE_TEXTS['MIT']}",
        )
    )
    variants.append(
        (
            "BSD-2-Clause",
            f"Copyright 2020, Ana Example\nAll rights reserved.\n{LICENCE_TEXTS['BSD-2-Clause']}",
        )
    )
    assert collect_licences(spark, [text for _, text in variants]) == [
        (licence, [licence]) for licence, _ in variants
    ]


def test_modified_terms_and_licence_mentions_do_not_match(spark):
    texts = [
        LICENCE_TEXTS["MIT"].replace("without restriction", "with restriction"),
        LICENCE_TEXTS["MIT"] + "The Software shall be used on Sundays only.",
        "This is not released under the MIT License.",
        "Licensed under the Apache License, Version 3.0.",
        "Copyright 2024 Ana Example",
        *EDGE_CASE_TEXTS,
    ]
    assert collect_licences(spark, texts) == [(None, [])] * len(texts)


def test_detects_notice_lines_and_paragraphs_in_longer_text(spark):
    texts = [
        f"{prose(1, 50_000)}\nLicensed under CC BY-NC 4.0.",
        f"released under the MIT licence\n{prose(2)}\n// SPDX-License-Identifier: Apache-2.0\nAll rights reserved.",
        f"{prose(3)}\n \n{LICENCE_TEXTS['MPL-2.0']}\n{prose(4)}",
    ]
    multiple_licences = ["Apache-2.0", "LicenseRef-All-Rights-Reserved", "MIT"]
    assert collect_licences(spark, texts) == [
        (None, ["CC-BY-NC-4.0"]),
        (None, multiple_licences),
        (None, ["MPL-2.0"]),
    ]


def test_matches_long_licences_by_full_text(spark):
    full_texts = load_full_texts()
    names = [
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0-only",
        "GPL-3.0-only",
        "LGPL-3.0-only",
        "MPL-2.0",
    ]
    variants = [(name, full_texts[name]) for name in names] + [
        ("Apache-2.0", full_texts["Apache-2.0"].split("APPENDIX")[0])
    ]
    for version in ("GPL-2.0", "GPL-3.0"):
        header = re.search(
            "(?s)This program is free software.*(?=Also add information)",
            full_texts[f"{version}-only"],
        )
        variants.append((f"{version}-or-later", header[0]))
    assert [
        name for name, _ in collect_licences(spark, [text for _, text in variants])
    ] == [name for name, _ in variants]


def test_detects_multi_paragraph_licence_embedded_in_text(either_mode):
    expected = {}
    for licence, text in [
        *LICENCE_TEXTS.items(),
        ("CC0-1.0", load_full_texts()["CC0-1.0"]),
    ]:
        for variant in [
            text.strip(),
            text.replace("\n\n", "\n"),
            *make_format_variants(text),
        ]:
            expected[f"{prose(1)}\n{variant}\n\n{prose(2)}"] = [licence]
    expected[
        "\n".join(
            [
                prose(3),
                LICENCE_TEXTS["MIT"],
                LICENCE_TEXTS["Zlib"],
                LICENCE_TEXTS["MIT"],
            ]
        )
    ] = ["MIT", "Zlib"]
    expected[
        f"{prose(4)}\n{LICENCE_TEXTS['MIT'].replace('and/or sell', 'and/or rent')}"
    ] = []
    expected[f"{prose(5)}\nNo {LICENCE_TEXTS['MIT'].strip()}"] = []
    assert collect_licences(either_mode, expected) == [
        (None, licences) for licences in expected.values()
    ]


def test_custom_licence_table_handles_ties_and_duplicate_rows(spark):
    custom_licences = pa.table(
        {
            "licence": ["B", "A", "A", None, "Blank"],
            "text": ["Use it.", "use it", "USE IT", "keep", None],
        }
    )
    rows = [(1, "Use it!"), (1, "use it"), (2, "keep"), (None, "")]
    docs = make_documents_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    actual = scan_licences(docs, spark.createDataFrame(custom_licences)).drop("digest")
    assert_same_rows(
        actual,
        [(1, "A", ["A", "B"], True), (2, None, [], False), (None, None, [], False)],
    )
    assert scan_licences(make_documents_df(spark, [])).isEmpty()


def test_scan_uses_no_python_udfs(spark):
    assert not re.search(
        "Python|Arrow|Pandas",
        get_final_plan(scan_licences(make_documents_df(spark, ["text"]))),
    )
