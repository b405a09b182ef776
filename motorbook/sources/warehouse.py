"""Named Parquet tables with atomic commits: each update writes a new folder and then commits it to a journal.

Spark's overwrite mode deletes the old files before the new ones exist, and can't read a table while
rewriting it. So every write here goes to a new folder, and a small journal entry then lists the folders
that make up the table. An interrupted write is never committed, so readers never see it. The entry also
records the batch id, which makes writes idempotent: a replayed batch is detected and skipped.

    <root>/<table>/_journal/00000007.json    comment, schema, batch id, folders
    <root>/<table>/<write id>/...            Parquet files

Keyed updates are merge-on-read. Each is written as a *patch* holding only the old and new rows of the affected keys,
and reads filter out the old rows with an anti join. Write volume thus scales with the change, not with the table size.
Only a patch that is large relative to its table is applied eagerly, since every read would otherwise shuffle the table.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from motorbook.operators.frames import select_named, union_all
from motorbook.operators.joins import semi_join, anti_join, skew_join
from motorbook.operators.key_filter import get_broadcast_threshold
from motorbook.session import materialize, new_scratch_path, get_compression_codec
from motorbook.sources.catalog import register_table
from motorbook.sources.files import Folder, Journal

# Flags the deleted rows in a table's change set.
REMOVED_COLUMN = "table_removed"
# Maximum number of keys to look up with an IN filter, whose pushdown lets Parquet skip non-matching pages.
MAX_FILTER_KEYS = 1000

_PARTITION_COLUMN = "table_part"
_BATCH_PREFIX = "batch "
_PATCH_PREFIX = "patch "
_PATCHED_ROWS_SQL = """
SELECT * EXCEPT (table_patch)
FROM (SELECT *, 0 AS table_patch FROM {{base}}
      UNION ALL SELECT * EXCEPT (table_removed) FROM {{patches}} WHERE NOT table_removed) AS written
LEFT ANTI JOIN (SELECT {key} AS id, max(table_patch) AS patch
                FROM {{{removals}}} WHERE table_removed GROUP BY 1) AS removal
  ON written.{key} <=> removal.id AND written.table_patch < removal.patch
"""


@dataclass(frozen=True)
class Warehouse:
    """A folder of tables. If `database` is set, they are also registered in Spark's catalog with their comments.

    Once a table accumulates `batches_per_folder` appended batches or patches, their small files are compacted
    into one folder. If the patches have reached `fold_share` of the table size, they are merged into the base data.
    Batch ids are tracked per `source`, so several jobs can write to the same table, though not concurrently.
    """

    spark: SparkSession
    root: str
    database: str | None = None
    batches_per_folder: int = 20
    fold_share: float = 0.2
    source: str = ""
    # Folders written through this instance, by table. Only these are ever deleted.
    own_folders: dict[str, set[str]] = field(
        default_factory=lambda: defaultdict(set), init=False, compare=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def for_source(self, source: str) -> "Warehouse":
        """Return a copy that tracks batch ids for another source and shares this instance's `own_folders`."""
        warehouse = replace(self, source=source)
        object.__setattr__(warehouse, "own_folders", self.own_folders)
        return warehouse

    def folder(self, path: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{path}")

    def table(
        self, name: str, comment: str = "", partition_by: str | None = None
    ) -> "Table":
        """Open a table at its current version. `partition_by` is a low-cardinality, non-null SQL expression."""
        return Table(self, name, comment, partition_by)

    def tables(self) -> list["Table"]:
        """List all committed tables."""
        return [
            table
            for table in map(self.table, self.folder("").names("[!_]*"))
            if table.exists
        ]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def unused_folders(self) -> list[str]:
        """List superseded versions and uncommitted writes. They are safe to delete while no job is running."""
        referenced = {
            "/".join(path.split("/")[:2])
            for table in self.tables()
            for path in table.folders.values()
        }
        names = self.folder("").names("[!_]*")
        write_paths = [
            f"{name}/{write_id}"
            for name in names
            for write_id in self.folder(name).names("write-*")
        ]
        return [
            self.folder(path).full_path
            for path in write_paths
            if path not in referenced
        ]

    def remove_own_old_versions(self) -> None:
        """Delete superseded versions written through this instance, without waiting for active readers."""
        for name, folders in list(self.own_folders.items()):
            for folder in folders - set(self.table(name).folders.values()):
                self.folder(folder).delete()
                folders.remove(folder)

    def route(
        self,
        df: DataFrame,
        target: Column,
        tables: Mapping["Table", Sequence[str]],
        batch_id: int | None = None,
    ) -> None:
        """Write each row to the table named by `target` in a single pass; `tables` maps each table to its columns.

        Appends if a batch id is given, and otherwise overwrites the tables.
        """
        pending = [
            table
            for table in tables
            if batch_id is None or not table.has_batch(batch_id)
        ]
        if not pending:
            return
        written = self.write_parts(
            df.withColumn(_PARTITION_COLUMN, target),
            _generate_write_path(pending[0].name),
        )
        for table in pending:
            retained, label = (
                ({}, "all")
                if batch_id is None
                else (table.folders, f"{_BATCH_PREFIX}{batch_id}")
            )
            added = {label: written[table.name]} if table.name in written else {}
            table.commit(
                select_named(df, tables[table]).schema, retained | added, batch_id
            )
            table.compact()

    def write_parts(self, df: DataFrame, folder: str) -> dict[str, str]:
        """Write `df` partitioned by `_PARTITION_COLUMN`, and return the folder for each partition value."""
        df.write.partitionBy(_PARTITION_COLUMN).parquet(f"{self.root}/{folder}")
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in self.folder(folder).names(f"{_PARTITION_COLUMN}=*")
        }


# Merges one batch, identified by its batch id, into a warehouse.
BatchJob = Callable[[Warehouse, DataFrame, int], None]


class Table:
    """A warehouse table. Assumes a single writer at a time and increasing batch ids per source."""

    def __init__(
        self, warehouse: Warehouse, name: str, comment: str, partition_by: str | None
    ):
        self.name = name
        self._warehouse = warehouse
        self._journal = Journal(warehouse.spark, f"{warehouse.root}/{name}/_journal")
        self._partition_by = partition_by
        self._own_folders = warehouse.own_folders[name]
        self.comment = comment or self._journal.last.get("comment", "")

    @property
    def exists(self) -> bool:
        return self._journal.length > 0

    @property
    def folders(self) -> dict[str, str]:
        """The folder of each partition, appended batch or patch, relative to the warehouse root."""
        return self.detail("folders", {})

    @property
    def last_batch(self) -> int | None:
        return self.detail("batches", {}).get(self._warehouse.source)

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise LookupError(
                f"There is no complete table {self.name} in {self._warehouse.root}."
            )
        return StructType.fromJson(self.detail("schema"))

    @property
    def build(self) -> int | None:
        """The build number of the table's last full refresh."""
        return self.detail("build")

    def detail(self, name: str, default=None):
        """Return the latest committed value of a metadata field."""
        return self._journal.last.get(name, default)

    def has_batch(self, batch_id: int) -> bool:
        return self.last_batch is not None and batch_id <= self.last_batch

    def read(self) -> DataFrame:
        base = self._scan(
            self.folders.keys() - self._labels(_PATCH_PREFIX), self.schema
        )
        if not self._labels(_PATCH_PREFIX):
            return base
        patches = self._scan(
            self._labels(_PATCH_PREFIX), _build_patch_schema(self.schema)
        )
        pending = [
            label
            for label in self._labels(_PATCH_PREFIX)
            if self.folders[label] != self.detail("applied")
        ]
        if not pending:
            return base.union(
                patches.filter(~F.col(REMOVED_COLUMN)).drop(
                    "table_patch", REMOVED_COLUMN
                )
            )
        query = _PATCHED_ROWS_SQL.format(key=self.detail("key"), removals="pending")
        return self._warehouse.spark.sql(
            query,
            base=base,
            patches=patches,
            pending=self._scan(pending, patches.schema),
        )

    def rows_with(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match `keys` on all of its columns, using a null-safe semi join."""
        return semi_join(self.read(), keys)

    def changes(self, batch_id: int) -> DataFrame:
        """Return a batch's inserts and deletes (flagged by `REMOVED_COLUMN`). Empty after any later commit."""
        label = self.detail("changes", {}).get(f"{self._warehouse.source} {batch_id}")
        df = self._scan(
            self.folders.keys() & {label}, self.schema.add(REMOVED_COLUMN, "boolean")
        )
        return df.withColumn(REMOVED_COLUMN, F.coalesce(REMOVED_COLUMN, F.lit(False)))

    def replace(self, df: DataFrame, batch_id: int | None = None, **metadata) -> None:
        """Overwrite the table with `df` and record `metadata` in the commit."""
        self.commit(
            df.schema, {"all": self._write(df)}, batch_id, partition_by=None, **metadata
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append `df`, adding any new columns to the schema. No-op if the batch is already committed."""
        if not self.has_batch(batch_id):
            self._add(f"{_BATCH_PREFIX}{self._journal.length}", df, df.schema, batch_id)

    def amend(
        self, key: str, old_df: DataFrame | None, new_df: DataFrame, batch_id: int
    ) -> None:
        """Delete `old_df`, which must contain every stored row for its `key` values, and insert `new_df`.

        No-op if the batch is already committed. `old_df` is ignored if the table doesn't exist yet.
        """
        if self.has_batch(batch_id):
            return
        if not self.exists:
            return self._add(
                "all",
                new_df.sortWithinPartitions(key),
                new_df.schema,
                batch_id,
                key=key,
            )
        version = self._journal.length
        patch = union_all(
            [
                old_df.withColumn(REMOVED_COLUMN, F.lit(True)),
                new_df.withColumn(REMOVED_COLUMN, F.lit(False)),
            ]
        )
        self._add(
            f"{_PATCH_PREFIX}{version}",
            patch.withColumn("table_patch", F.lit(version)),
            new_df.schema,
            batch_id,
            key=key,
        )

    def upsert(
        self,
        key: str,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int,
    ) -> None:
        """Replace the stored rows for the keys in `changes` with `merge_fn` applied to those rows plus the changes."""
        if self.has_batch(batch_id):
            return
        if not self.exists:
            return self.amend(key, None, merge_fn(changes), batch_id)
        changes = materialize(changes)
        keys = [row[0] for row in changes.select(key).take(MAX_FILTER_KEYS + 1)]
        use_filter = len(keys) <= MAX_FILTER_KEYS and None not in keys
        old_df = materialize(
            self.read().filter(F.col(key).isin(keys))
            if use_filter
            else self.rows_with(changes.select(key))
        )
        self.amend(key, old_df, merge_fn(union_all([old_df, changes])), batch_id)

    def compact(self) -> None:
        """Compact recently appended batches, or patches, into one folder once there are `batches_per_folder`."""
        batches = self._labels(_BATCH_PREFIX)
        patches = self._labels(_PATCH_PREFIX)
        if len(batches) >= self._warehouse.batches_per_folder:
            df = self._scan(batches, self.schema).hint("rebalance")
            self._rewrite(batches, f"through {self._journal.length}", df)
        if len(patches) < self._warehouse.batches_per_folder:
            return
        key = self.detail("key")
        sizes = {
            label: self._warehouse.folder(folder).size()
            for label, folder in self.folders.items()
        }
        if sum(sizes[label] for label in patches) >= self._warehouse.fold_share * sum(
            sizes.values()
        ):
            return self._rewrite(
                self.folders, "all", self.read().sortWithinPartitions(key)
            )
        # Rows written before a key's latest delete are obsolete and can be dropped.
        df = self._scan(patches, _build_patch_schema(self.schema))
        latest_deletes = (
            df.filter(REMOVED_COLUMN)
            .groupBy(key)
            .agg(F.max("table_patch").alias("table_removal"))
        )
        retained_df = skew_join(df, latest_deletes, [key], match_nulls=True).filter(
            "table_patch >= coalesce(table_removal, 0)"
        )
        self._rewrite(
            patches, patches[-1], retained_df.drop("table_removal").hint("rebalance")
        )

    def append_stream(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream through Spark's file sink, which tracks committed batches itself."""
        folder = f"{self.name}/stream"
        if not self.exists:
            self._warehouse.folder(folder).create()
            self.commit(df.schema, {"stream": folder}, None)
        elif self.folders != {"stream": folder}:
            raise ValueError(
                f"Table {self.name} is written by a batch job; give the stream its own warehouse."
            )
        return df.writeStream.format("parquet").option(
            "path", f"{self._warehouse.root}/{folder}"
        )

    def upsert_partitions(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int,
    ) -> None:
        """Overwrite the affected partitions with `merge_fn` applied to their stored rows plus `changes`.

        Best for time-partitioned tables where a batch affects few partitions. The changes are read twice,
        so cache them if they are expensive to compute.
        """
        if self.has_batch(batch_id):
            return
        partition_expr, affected = F.expr(self._partition_by).cast("string"), set(
            self.folders
        )
        if self.detail("partition_by") == self._partition_by:
            affected &= {
                row[0] for row in changes.select(partition_expr).distinct().collect()
            }
        merged_df = merge_fn(
            union_all([self._scan(affected, self.schema), changes])
            if self.exists
            else changes
        )
        written = self._warehouse.write_parts(
            merged_df.withColumn(_PARTITION_COLUMN, partition_expr).hint(
                "rebalance", _PARTITION_COLUMN
            ),
            _generate_write_path(self.name),
        )
        self._own_folders.update(written.values())
        retained = {
            name: folder
            for name, folder in self.folders.items()
            if name not in affected
        }
        self.commit(
            merged_df.schema,
            retained | written,
            batch_id,
            partition_by=self._partition_by,
        )

    def commit(
        self,
        schema: StructType,
        folders: dict[str, str],
        batch_id: int | None,
        **metadata,
    ) -> None:
        """Commit `folders` as the table's new version. Earlier metadata carries over unless overridden."""
        warehouse = self._warehouse
        in_use = {*self.folders.values(), *folders.values()}
        batches = self.detail("batches", {}) | (
            {} if batch_id is None else {warehouse.source: batch_id}
        )
        entry = {
            "comment": self.comment,
            "schema": schema.jsonValue(),
            "batches": batches,
            "folders": folders,
        }
        entry = self._journal.last | entry | {"changes": {}} | metadata
        # Write the journal last: after a crash in between, the write is retried, so the catalog never stays stale.
        if warehouse.database:
            self._publish(schema, folders, entry.get("key"))
        self._journal.append(entry)
        # Retain the previous version for in-flight readers, along with everything written by other runs.
        for folder in self._own_folders - in_use:
            warehouse.folder(folder).delete()
        self._own_folders &= in_use

    def _add(
        self, label: str, df: DataFrame, schema: StructType, batch_id: int, **metadata
    ) -> None:
        """Write and commit `df` under `label`. It may read from this table, so it is written before compaction."""
        folder = _generate_write_path(self.name)
        df.write.parquet(f"{self._warehouse.root}/{folder}")
        if label.startswith(_PATCH_PREFIX) and self._is_large_part(folder):
            patch = self._warehouse.spark.read.schema(df.schema).parquet(
                f"{self._warehouse.root}/{folder}"
            )
            retained = {
                "all": self._write(
                    anti_join(
                        self.read(),
                        patch.filter(REMOVED_COLUMN).select(metadata["key"]),
                    )
                )
            }
            metadata["applied"] = folder
        else:
            self.compact()
            retained = self.folders
        self._own_folders.add(folder)
        existing_fields = list(self.schema) if self.exists else []
        new_fields = [
            column
            for column in schema
            if column.name.lower() not in {f.name.lower() for f in existing_fields}
        ]
        changes = {f"{self._warehouse.source} {batch_id}": label}
        self.commit(
            StructType(existing_fields + new_fields),
            retained | {label: folder},
            batch_id,
            changes=changes,
            **metadata,
        )

    def _is_large_part(self, folder: str) -> bool:
        """Check whether a new folder is too large to broadcast and at least `fold_share` of the resulting table."""
        warehouse = self._warehouse
        size = warehouse.folder(folder).size()
        other_sizes = map(Folder.size, map(warehouse.folder, self.folders.values()))
        return size > get_broadcast_threshold(
            warehouse.spark
        ) and size >= warehouse.fold_share * (size + sum(other_sizes))

    def _rewrite(
        self, old_labels: Collection[str], new_label: str, df: DataFrame
    ) -> None:
        retained = {
            name: folder
            for name, folder in self.folders.items()
            if name not in old_labels
        }
        self.commit(self.schema, retained | {new_label: self._write(df)}, None)

    def _labels(self, prefix: str) -> list[str]:
        return [label for label in self.folders if label.startswith(prefix)]

    def _scan(self, labels: Collection[str], schema: StructType) -> DataFrame:
        spark = self._warehouse.spark
        root = self._warehouse.root
        if not labels:
            return spark.range(0).select(
                *[
                    F.lit(None).cast(column.dataType).alias(column.name)
                    for column in schema
                ]
            )
        return spark.read.schema(schema).parquet(
            *[f"{root}/{self.folders[label]}" for label in sorted(labels)]
        )

    def _publish(
        self, schema: StructType, folders: dict[str, str], key: str | None
    ) -> None:
        warehouse = self._warehouse
        root = self._warehouse.folder("").full_path

        def resolve_location(paths: list[str]) -> str:
            if not paths:
                paths = [f"{self.name}/empty"]
                warehouse.folder(paths[0]).create()
            return (
                f"{root}/{paths[0]}"
                if len(paths) == 1
                else f"{root}/{{{','.join(paths)}}}"
            )

        patches = [
            folder
            for label, folder in folders.items()
            if label.startswith(_PATCH_PREFIX)
        ]
        parts = {
            "base": (
                resolve_location(
                    [folder for folder in folders.values() if folder not in patches]
                ),
                schema,
            )
        }
        if patches:
            parts["patches"] = resolve_location(patches), _build_patch_schema(schema)
        query = (
            _PATCHED_ROWS_SQL.format(key=key, removals="patches") if patches else None
        )
        register_table(
            warehouse.spark,
            warehouse.database,
            root,
            self.name,
            self.comment,
            parts,
            query,
        )

    def _write(self, df: DataFrame) -> str:
        folder = _generate_write_path(self.name)
        df.write.parquet(
            f"{self._warehouse.root}/{folder}",
            compression=get_compression_codec(self._warehouse.spark),
        )
        self._own_folders.add(folder)
        return folder


def _build_patch_schema(schema: StructType) -> StructType:
    return (
        StructType(list(schema))
        .add("table_patch", "integer")
        .add(REMOVED_COLUMN, "boolean")
    )


def _generate_write_path(table_name: str) -> str:
    return f"{table_name}/write-{uuid.uuid4().hex[:16]}"
