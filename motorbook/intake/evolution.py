"""Load landing lines into bronze tables with schema evolution, so new source fields immediately become typed columns.

Each table tracks the value types observed at each JSON path, and rows with undeclared fields retain their raw JSON.
A new field only adds a column. A value that doesn't fit a column's type widens it, and stored rows are then reparsed
from their raw JSON, so no landing file is read twice and numbers keep their original formatting.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from motorbook.functions.common import all_not_null
from motorbook.incremental.upserts import add_to_bronze, get_medallion_table
from motorbook.intake.json_shapes import (
    ELEMENT,
    Path,
    Shape,
    resolve_common_type,
    conform,
    iter_path_kinds,
    parse,
    iter_scalars,
)
from motorbook.operators.frames import (
    with_column_no_pushdown,
    make_unique_names,
    quoted,
    union_all,
)
from motorbook.plans.tables import BRONZE_TABLES, TABLES
from motorbook.session import parallel_map, materialize, scratch_scope
from motorbook.sources.erased import drop_erased_records
from motorbook.sources.feeds import FEEDS, Feed
from motorbook.sources.landing import WHOLE_RECORD, with_parsed_fields
from motorbook.sources.warehouse import Table, Warehouse

_SCALAR_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}
_SCALAR_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("path", "data_type")]
    + [
        StructField(f"{kind}_value", scalar_type)
        for kind, scalar_type in _SCALAR_TYPES.items()
    ]
)


def load_lines(warehouse: Warehouse, lines: DataFrame, batch_id: int) -> None:
    """Append a batch of lines from `read_lines` to the five bronze tables. Replaying a batch is a no-op.

    Each row has its source `file_name` and `line_no`; malformed lines are kept in `corrupt_record`. A field whose
    name collides with another, ignoring case, is stored with the prefix `extra_`.
    """
    with scratch_scope():
        parallel_map(
            warehouse.spark,
            lambda feed: _load_feed(warehouse, feed, lines, batch_id),
            FEEDS.values(),
        )


def read_stored_scalars(warehouse: Warehouse) -> DataFrame:
    """Flatten the stored undeclared fields to one row per non-null scalar, with its source line, path and type."""

    def read_feed_scalars(feed: Feed) -> DataFrame:
        table = warehouse.table(BRONZE_TABLES[feed])
        shape = _infer_shape(
            table.detail("kinds", []), table.detail("fixed_columns", [])
        )
        fields_json = F.to_json(
            F.struct(
                *[
                    quoted(field_shape.stored_as)
                    for field_shape in shape.parts.values()
                ],
                "line_no",
            )
        )
        scalars = _apply_arrow_udf(
            fields_json,
            lambda text: list(iter_scalars(json.loads(text), shape, "")),
            ArrayType(_SCALAR_SCHEMA),
        )
        df = table.read().where(all_not_null(WHOLE_RECORD))
        return df.select(
            "file_name", "line_no", F.lit(feed.name).alias("folder"), F.inline(scalars)
        )

    return union_all(map(read_feed_scalars, FEEDS.values()))


def _load_feed(
    warehouse: Warehouse, feed: Feed, lines: DataFrame, batch_id: int
) -> None:
    table = get_medallion_table(warehouse, BRONZE_TABLES[feed])
    declared_fields = feed.fields
    if table.has_batch(batch_id):
        return
    feed_lines = lines.where(F.col("folder") == feed.name).select(
        "file_name", "line_no", "landed_at", "line_text"
    )
    records = materialize(
        drop_erased_records(
            with_parsed_fields(feed_lines, "line_text", declared_fields),
            feed,
            warehouse,
        )
    )
    bronze_df = TABLES[table.name].build(records)

    def extract_undeclared_kinds(text: str) -> list[str]:
        return [
            json.dumps(entry)
            for entry in set(iter_path_kinds(parse(text)))
            if entry[0][0] not in declared_fields
        ]

    # Only schema metadata is collected to the driver: one entry per distinct path and type.
    entries = F.explode(
        _apply_arrow_udf(
            F.col(WHOLE_RECORD), extract_undeclared_kinds, ArrayType(StringType())
        )
    )
    batch_kinds = {
        row[0]
        for row in records.where(all_not_null(WHOLE_RECORD))
        .select(entries)
        .distinct()
        .collect()
    }
    path_kinds = sorted(batch_kinds.union(table.detail("kinds", [])))
    shape = _infer_shape(path_kinds, bronze_df.columns)
    if not table.exists or path_kinds != table.detail("kinds"):
        _evolve_table_schema(
            table, bronze_df, shape, kinds=path_kinds, fixed_columns=bronze_df.columns
        )
    add_to_bronze(warehouse, feed, _with_typed_fields(bronze_df, shape), batch_id)


def _evolve_table_schema(table: Table, df: DataFrame, shape: Shape, **details) -> None:
    """Evolve the table schema to match `shape`. Files are rewritten only if a column's type or name changes."""
    if not table.exists:
        return table.commit(_with_typed_fields(df, shape).schema, {}, None, **details)
    if table.detail("kinds") is None:
        raise ValueError(
            f"Table {table.name} has a fixed schema; give this load its own warehouse."
        )
    previous_shape = _infer_shape(table.detail("kinds"), df.columns)
    if all(
        shape.parts[name] == field_shape
        for name, field_shape in previous_shape.parts.items()
    ):
        table.commit(table.schema, table.folders, None, **details)
    else:
        table.replace(
            _with_typed_fields(table.read().select(*df.columns), shape), **details
        )


def _infer_shape(path_kinds: Iterable[str], reserved_names: Iterable[str]) -> Shape:
    """Infer the schema of a table's undeclared fields from JSON-encoded (path, kind) pairs."""
    child_kinds = defaultdict(lambda: defaultdict(set))
    for path, kind in map(json.loads, path_kinds):
        child_kinds[tuple(path[:-1])][path[-1]].add(kind)

    def build_shape(path: Path, kind: str, stored_as: str) -> Shape:
        keys = (
            [ELEMENT]
            if kind == "array"
            else sorted(child_kinds[path]) if kind == "struct" else []
        )
        names = make_unique_names(
            [key or "" for key in keys],
            ["", *(() if path else reserved_names)],
            "extra_",
        )
        children = {
            key: build_shape(
                (*path, key), resolve_common_type(child_kinds[path][key]), name
            )
            for key, name in zip(keys, names)
        }
        return Shape(kind, stored_as, children)

    return build_shape((), "struct", "")


def _to_spark_type(shape: Shape) -> DataType:
    if shape.kind == "array":
        return ArrayType(_to_spark_type(shape.parts[ELEMENT]))
    if shape.kind != "struct":
        return _SCALAR_TYPES[shape.kind]
    fields = [
        StructField(field_shape.stored_as, _to_spark_type(field_shape))
        for field_shape in shape.parts.values()
    ]
    # Parquet can't store an empty struct.
    return StructType(fields or [StructField("no_members", BooleanType())])


def _with_typed_fields(df: DataFrame, shape: Shape) -> DataFrame:
    if not shape.parts:
        return df
    conformed_json = _apply_arrow_udf(
        F.col(WHOLE_RECORD), lambda text: conform(parse(text), shape), StringType()
    )
    return with_column_no_pushdown(
        df, "typed", F.from_json(conformed_json, _to_spark_type(shape))
    ).select(*df.columns, "typed.*")


def _apply_arrow_udf(
    text_col: Column, convert: Callable[[str], object], return_type: DataType
) -> Column:
    """Apply `convert` to the non-null values of a string column, in Arrow batches."""
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def convert_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [text and convert(text) for text in batch.to_pylist()], arrow_type
        )

    return convert_batch(text_col)
