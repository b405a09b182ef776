"""Tests for schema evolution: undeclared fields become typed columns that widen across batches. Data is synthetic."""

import pyarrow as pa

from motorbook.intake import queries
from motorbook.intake.evolution import load_lines, read_stored_scalars
from tests.support import (
    SCHEMAS,
    assert_same_rows,
    to_sorted_rows,
    stopped_before_commit,
    utc,
    write_archive,
)

EARLY_LINES = [
    '{"claim_id": "L1", "n": 1, "mixed": 1.50, "o": {"k": [1, null], "K": true}, "flat": { "a" : "\\u00e9" }}',
    '{"claim_id": "L2", "n": "first", "n": 2, "none": null, "hollow": {}, "list": [], "Status": -0}',
    '{"claim_id": "L3", "n": "cut',
]
LATE_LINES = [
    '{"claim_id": "L1", "n": 2.5, "mixed": "x", "o": {"k": [9223372036854775808], "new": {"a.b": 1}}, "flat": 7}',
    '{"list": [{"v": 1}, {"v": false}], "deep": ' + "[" * 30 + "1" + "]" * 30 + "}",
]
EXPECTED_SCALARS = [
    (0, "n", 1.0),
    (0, "mixed", "1.50"),
    (0, "o.k[0]", 1.0),
    (0, "o.K", True),
    (0, "flat", '{"a":"\\u00e9"}'),
    (1, "n", 2.0),
    (1, "Status", 0),
    (3, "n", 2.5),
    (3, "mixed", "x"),
    (3, "o.k[0]", 2.0**63),
    (3, "o.new.a.b", 1),
    (3, "flat", "7"),
    (4, "list[0].v", "1"),
    (4, "list[1].v", "false"),
    (4, "deep" + "[0]" * 30, 1),
]


def landed(lines: list[str], start_line_no: int, year: int) -> list[dict]:
    metadata = {
        "file_name": "claims.json",
        "folder": "claims",
        "landed_at": utc(f"{year}-01-01"),
    }
    return [
        metadata | {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start_line_no)
    ]


def expected_rows() -> list[tuple]:
    dtypes = {int: "bigint", float: "double", bool: "boolean", str: "string"}
    return [
        (
            "claims.json",
            line_no,
            "claims",
            path,
            dtypes[type(value)],
            *[value if type(value) is t else None for t in dtypes],
        )
        for line_no, path, value in EXPECTED_SCALARS
    ]


def test_later_batch_widens_existing_columns_after_interruption(spark, warehouse):
    def load_batch(batch_id: int, lines: list[dict]) -> None:
        load_lines(
            warehouse,
            spark.createDataFrame(
                pa.Table.from_pylist(lines, SCHEMAS["landing_lines"])
            ),
            batch_id,
        )

    load_batch(1, landed(EARLY_LINES, 0, 2024))
    dtypes = dict(warehouse.read("bronze_claims").dtypes)
    assert (dtypes["n"], dtypes["mixed"], dtypes["flat"]) == (
        "bigint",
        "double",
        "struct<a:string>",
    )
    with stopped_before_commit("bronze_claims"):
        load_batch(2, landed(LATE_LINES, 3, 2025))
    for _ in range(2):
        load_batch(2, landed(LATE_LINES, 3, 2025))
    assert_same_rows(read_stored_scalars(warehouse), expected_rows())

    folders_before = warehouse.table("bronze_claims").folders
    load_batch(3, landed(['{"claim_id": "L4", "added": true}'], 5, 2026))
    assert folders_before.items() < warehouse.table("bronze_claims").folders.items()
    claims_df = warehouse.read("bronze_claims").select(
        "claim_id", "is_duplicate_claim", "added", "corrupt_record"
    )
    assert set(to_sorted_rows(claims_df)) >= {
        ("L1", True, None, None),
        ("L4", False, True, None),
        (None, True, None, EARLY_LINES[2]),
    }


def test_single_batch_matches_incremental_load(spark, tmp_path):
    archive_dir = write_archive(
        tmp_path, {"landing_lines": landed(EARLY_LINES + LATE_LINES, 0, 2024)}
    )
    assert_same_rows(
        queries.bronze_schema_evolution(spark, archive_dir), expected_rows()
    )
