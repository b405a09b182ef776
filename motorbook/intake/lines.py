"""Parse, validate and profile landing lines.

Each function takes a DataFrame with file_name, line_no, folder, line_text and landed_at columns. Lines are
processed independently, so file size doesn't matter.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorbook.functions.common import is_blank, all_not_null
from motorbook.functions.json_text import (
    is_plain_object,
    object_members,
    parse_object,
    parse_object_verbatim,
)
from motorbook.layers.bronze import FEED_PARSERS
from motorbook.operators.frames import with_column_no_pushdown
from motorbook.session import run_in_parallel
from motorbook.sources.feeds import FEEDS, Feed
from motorbook.sources.landing import CORRUPT_RECORD, write_landing_lines
from motorbook.sources.warehouse import Warehouse

LINEAGE_COLUMNS = ("file_name", "line_no")
QUARANTINE_TABLE = "landing_quarantine"
EXTRA_FIELDS_TABLE = "landing_extra_fields"


def read_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each non-blank line in the feed's folder into a typed record with lineage columns.

    A line that isn't exactly one JSON object yields null fields, with its raw text in `corrupt_record`.
    """
    feed_lines = lines.filter((F.col("folder") == feed.name) & ~is_blank("line_text"))
    parsed_df = with_column_no_pushdown(
        feed_lines, "record", parse_object_verbatim("line_text", feed.fields)
    )
    corrupt_record = F.when(F.isnull("record"), F.col("line_text")).alias(
        CORRUPT_RECORD
    )
    return FEED_PARSERS[feed](
        parsed_df.select(*LINEAGE_COLUMNS, "record.*", corrupt_record, "landed_at")
    )


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Add a `reason` column stating why the line failed validation, or null if it is valid."""
    key_fields = sorted({feed.key for feed in FEEDS.values()})
    ids = F.col("ids")
    reason = (
        F.when(~F.col("folder").isin(*FEEDS), "unknown_folder")
        .when(is_blank("line_text"), "blank")
        .when(ids.isNull(), "malformed")
        .when(_case_by_feed(lambda feed: ids[feed.key], "") == "", "missing_key")
    )
    return (
        with_column_no_pushdown(lines, "ids", parse_object("line_text", key_fields))
        .withColumn("reason", reason)
        .drop("ids")
    )


def quarantine_invalid_lines(
    lines: DataFrame, accepted_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Write valid lines to one folder per feed; quarantine and return invalid lines with their rejection reason.

    A rerun overwrites the quarantine table and writes only the valid lines not already in the feed folders.
    """
    validated_df = with_rejection_reason(lines)
    rejected_df = validated_df.filter(all_not_null("reason")).select(
        *LINEAGE_COLUMNS, "folder", "reason", "line_text"
    )
    table = warehouse.table(
        QUARANTINE_TABLE, "Landed lines that can't become records, and why"
    )
    accepted_df = validated_df.filter(F.isnull("reason"))
    run_in_parallel(
        warehouse.spark,
        lambda: write_landing_lines(accepted_df, accepted_dir),
        lambda: table.replace(rejected_df),
    )
    return table.read()


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Profile each folder's top-level fields: inferred type, occurrence counts and first landing time."""
    kinds = F.col("kinds")
    inferred_type = (
        F.when(F.size(kinds) == 1, F.get(kinds, 0))
        .when(F.array_sort(kinds) == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    # Pre-aggregate by type so that the pass over all values uses a plain hash aggregation.
    kind_counts = (
        _explode_json_fields(lines)
        .groupBy("folder", "field_name", "kind")
        .agg(F.count("*").alias("lines"), F.min("landed_at").alias("first_landed_at"))
    )
    is_null = F.col("kind") == "null"
    field_stats = kind_counts.groupBy("folder", "field_name").agg(
        F.collect_list(F.when(~is_null, F.col("kind"))).alias("kinds"),
        F.sum("lines").alias("present_count"),
        F.sum(F.when(is_null, F.col("lines")).otherwise(0)).alias("null_count"),
        F.min("first_landed_at").alias("first_landed_at"),
    )
    profile_df = field_stats.withColumn("kinds", inferred_type).withColumnRenamed(
        "kinds", "inferred_type"
    )
    return profile_df.withColumn("is_declared", _is_declared())


def extract_extra_fields(lines: DataFrame) -> DataFrame:
    """Return one row for each field in a line that its feed's schema doesn't declare."""
    matches_schema = _case_by_feed(
        lambda feed: is_plain_object("line_text", feed.fields), False
    )
    extra_fields = _explode_json_fields(lines.filter(~matches_schema)).filter(
        ~_is_declared()
    )
    return extra_fields.select(
        *LINEAGE_COLUMNS, "field_name", "folder", F.col("value").alias("field_value")
    )


def store_extra_fields(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store undeclared fields in a side table so that schema drift causes no data loss."""
    table = warehouse.table(
        EXTRA_FIELDS_TABLE, "Fields that senders added beyond the declared schemas"
    )
    table.replace(extract_extra_fields(lines))
    return table.read()


def _explode_json_fields(lines: DataFrame) -> DataFrame:
    exploded_df = lines.select(
        *LINEAGE_COLUMNS, "folder", "landed_at", F.inline(object_members("line_text"))
    )
    return exploded_df.withColumnRenamed("name", "field_name")


def _is_declared() -> Column:
    return _case_by_feed(lambda feed: F.col("field_name").isin(*feed.fields), False)


def _case_by_feed(build_expr: Callable[[Feed], Column], default: object) -> Column:
    """Evaluate the expression for the row's feed, falling back to `default` if it is null or the folder is unknown."""
    return F.coalesce(
        *[
            F.when(F.col("folder") == name, build_expr(feed))
            for name, feed in FEEDS.items()
        ],
        F.lit(default)
    )
