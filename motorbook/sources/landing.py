"""Batch and streaming I/O for landing folders, with one folder of JSON Lines files per feed.

Each non-blank line produces exactly one record, parsed independently of other lines. Spark's JSON reader expands a
top-level array into zero or more records and accepts trailing content after an object, so files are read as text
instead. Batch and streaming reads share the same parser.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorbook.functions.common import is_blank, all_not_null
from motorbook.functions.json_text import (
    is_plain_object,
    parse_object_verbatim,
    parse_plain_object,
)
from motorbook.operators.frames import (
    with_column_no_pushdown,
    make_unique_names,
    union_all,
)
from motorbook.operators.ordered import with_position
from motorbook.session import (
    configure,
    parallel_map,
    materialize,
    get_compression_codec,
)
from motorbook.sources.feeds import FEEDS, TELEMATICS, Feed
from motorbook.sources.files import Folder

# Archive table of unparsed file contents, one row per line.
LINES_TABLE = "landing_lines.parquet"
LINES_SCHEMA = "file_name string, line_no bigint, folder string, line_text string, landed_at timestamp"
CORRUPT_RECORD = "corrupt_record"
WHOLE_RECORD = "whole_record"
# Fallback folder names, used when no folder matches the feed name.
FOLDER_ALIASES = {TELEMATICS: "iot_telematics"}
# Gzip files aren't splittable, so cap the lines per file to keep reads parallel.
LINES_PER_FILE = 250_000
_FILE_TIME = "_metadata.file_modification_time"


def read_landing(
    spark: SparkSession, landing_dir: str, feed: Feed, with_unknown: bool = False
) -> DataFrame:
    """Read a feed's declared fields as strings, plus `landed_at`, which defaults to the file modification time.

    A line that isn't a single JSON object yields null fields. With `with_unknown`, the read is lossless: each
    undeclared field becomes an extra string column, and any malformed lines are kept in `corrupt_record`. In that
    mode the files are parsed once and materialized as Parquet for all downstream steps.
    """
    records = _parse_records(_read_feed_lines(spark, landing_dir, feed), feed)
    if with_unknown:
        return _add_undeclared_columns(
            materialize(records, get_compression_codec(spark)), feed
        )
    return records.drop(WHOLE_RECORD, CORRUPT_RECORD)


def scan_landing(spark: SparkSession, landing_dir: str, feed: Feed) -> DataFrame:
    """Read like `read_landing` with `with_unknown`, but skip full materialization for single-pass callers.

    Lines matching `is_plain_object` can't add columns, so they are parsed lazily and only the remaining lines are
    parsed and materialized up front. Both passes read the files that existed at call time.
    """
    lines = _read_feed_lines(spark, landing_dir, feed)
    fields = [*feed.fields, "landed_at"]
    is_plain = is_plain_object("value", fields)
    plain_records = with_column_no_pushdown(
        lines.filter(is_plain), "record", parse_plain_object("value", fields)
    )
    other_records = _add_undeclared_columns(
        materialize(
            _parse_records(lines.filter(~is_plain), feed), get_compression_codec(spark)
        ),
        feed,
    )
    return union_all(
        [
            other_records,
            _with_landing_time(plain_records.select("file_time", "record.*")),
        ]
    )


def landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the `folder`, `file_name` and `path` of every file in the landing subfolders, without opening any."""
    return spark.read.load(_list_subfolders(spark, landing_dir), "binaryFile").select(
        *_file_columns(F.col("path")), "path"
    )


def read_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read raw lines from an archive or from landing subfolders, with their file, line number and landing time."""
    if Folder(configure(spark), source_dir).has(LINES_TABLE):
        return spark.read.schema(LINES_SCHEMA).parquet(f"{source_dir}/{LINES_TABLE}")
    return read_files(spark, _list_subfolders(spark, source_dir))


def read_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the given landing files as numbered lines. Large files are split across tasks and numbered by block."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    lines = (
        configure(spark)
        .read.text(escaped_paths, lineSep="\n")
        .select(
            *_file_columns(
                F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
            ),
            F.col("value").alias("line_text"),
            F.col(_FILE_TIME).alias("landed_at"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("read_order"),
        )
    )
    numbered = with_position(
        materialize(lines),
        ["folder", "file_name"],
        ["read_order"],
        slice_by=F.col("block"),
    )
    return numbered.select(
        "file_name",
        F.col("position").alias("line_no"),
        "folder",
        "line_text",
        "landed_at",
    )


def with_parsed_fields(lines: DataFrame, text: str, fields: Sequence[str]) -> DataFrame:
    """Drop blank lines and replace the JSON column named by `text` with the parsed `fields`.

    The raw line is kept in `whole_record` if it has extra fields, or in `corrupt_record` if it isn't a single object.
    """
    line = F.col(text)
    record = F.col("record")
    is_plain = F.col("is_plain")
    flagged_lines = lines.filter(~is_blank(line)).withColumn(
        "is_plain", is_plain_object(line, fields)
    )
    parsed = F.when(is_plain, parse_plain_object(line, fields)).otherwise(
        parse_object_verbatim(text, fields)
    )
    has_extra_fields = ~is_plain & (
        F.size(F.array_except(F.json_object_keys(line), F.lit([*fields]))) > 0
    )
    return with_column_no_pushdown(flagged_lines, "record", parsed).select(
        *lines.drop(text).columns,
        "record.*",
        F.when(record.isNotNull() & has_extra_fields, line).alias(WHOLE_RECORD),
        F.when(record.isNull(), line).alias(CORRUPT_RECORD),
    )


def stream_landing(
    spark: SparkSession,
    landing_dir: str,
    feed: Feed,
    file_format: str = "json",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream records with the declared schema from a feed's folder of "json" or "parquet" files.

    JSON records also include the `whole_record` and `corrupt_record` columns from `with_parsed_fields`.
    """
    reader = configure(spark).readStream
    path = _resolve_feed_folder(spark, landing_dir, feed)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if file_format == "json":
        return _parse_records(_with_file_time(reader.text(path, lineSep="\n")), feed)
    return reader.load(path, file_format, feed.schema)


def write_landing_records(
    records: DataFrame, landing_dir: str, feed: Feed, file_format: str = "json"
) -> None:
    """Append archived records to a feed's landing folder as new files, preserving `landed_at`.

    JSON output is gzipped because it repeats field names on every line and is ten times the size of the archive.
    """
    options = {}
    if file_format == "json":
        options = {"compression": "gzip", "maxRecordsPerFile": LINES_PER_FILE}
        # The JSON writer's default timestamp format would drop microseconds.
        records = records.withColumn("landed_at", F.col("landed_at").cast("string"))
    records.write.save(f"{landing_dir}/{feed.name}", file_format, "append", **options)


def write_landing_lines(lines: DataFrame, landing_dir: str) -> None:
    """Append raw lines to the five feeds' landing folders, ignoring lines from other folders.

    The write is idempotent: existing lines are skipped, so a rerun adds no duplicates, even after an interruption.
    """
    spark = lines.sparkSession
    # An embedded line feed would split the line, so use a carriage return, which JSON treats the same way.
    line_text = F.replace("line_text", F.lit("\n"), F.lit("\r"))

    def write_feed_lines(feed_name: str) -> None:
        pending_lines = lines.filter(F.col("folder") == feed_name).select(line_text)
        if Folder(spark, landing_dir).has(feed_name):
            pending_lines = pending_lines.exceptAll(
                spark.read.text(f"{landing_dir}/{feed_name}", lineSep="\n")
            )
        pending_lines.write.mode("append").text(f"{landing_dir}/{feed_name}")

    parallel_map(spark, write_feed_lines, FEEDS)


def _resolve_feed_folder(spark: SparkSession, landing_dir: str, feed: Feed) -> str:
    name = feed.name
    if feed in FOLDER_ALIASES:
        landing = Folder(spark, landing_dir)
        name = next(filter(landing.has, (name, FOLDER_ALIASES[feed])), name)
    return f"{landing_dir}/{name}"


def _list_subfolders(spark: SparkSession, landing_dir: str) -> list[str]:
    return [
        f"{landing_dir}/{name}" for name in Folder(spark, landing_dir).names("[!_.]*")
    ]


def _file_columns(path: Column) -> list[Column]:
    parts = F.split(path, "/")
    return [
        F.element_at(parts, -2).alias("folder"),
        F.element_at(parts, -1).alias("file_name"),
    ]


def _read_feed_lines(spark: SparkSession, landing_dir: str, feed: Feed) -> DataFrame:
    return _with_file_time(
        configure(spark).read.text(
            _resolve_feed_folder(spark, landing_dir, feed), lineSep="\n"
        )
    )


def _with_file_time(lines: DataFrame) -> DataFrame:
    return lines.select("value", F.col(_FILE_TIME).alias("file_time"))


def _parse_records(lines: DataFrame, feed: Feed) -> DataFrame:
    return _with_landing_time(
        with_parsed_fields(lines, "value", [*feed.fields, "landed_at"])
    )


def _with_landing_time(records: DataFrame) -> DataFrame:
    landed_at = F.coalesce(F.col("landed_at").try_cast("timestamp"), "file_time")
    return records.withColumn("landed_at", landed_at).drop("file_time")


def _add_undeclared_columns(records: DataFrame, feed: Feed) -> DataFrame:
    """Add a column for each undeclared field. Only the distinct field names are collected to the driver."""
    known_cols = [*feed.fields, "landed_at"]
    # A null key marks a corrupt record.
    json_keys = F.when(all_not_null(CORRUPT_RECORD), F.array(F.lit(None))).otherwise(
        F.json_object_keys(WHOLE_RECORD)
    )
    distinct_keys = {
        row[0] for row in records.select(F.explode(json_keys)).distinct().collect()
    }
    extra_fields = sorted(distinct_keys - {None, *known_cols})
    corrupt_cols = [CORRUPT_RECORD] * (None in distinct_keys)
    if not extra_fields:
        return records.select(*known_cols, *corrupt_cols)
    aliases = make_unique_names(
        extra_fields, ["", *known_cols, CORRUPT_RECORD], "extra_"
    )
    with_extras = with_column_no_pushdown(
        records, "extra", parse_object_verbatim(WHOLE_RECORD, extra_fields, aliases)
    )
    return with_extras.select(*known_cols, "extra.*", *corrupt_cols)
