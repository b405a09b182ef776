"""Tests for warehouse tables: atomic commits, idempotent batch writes and cleanup that preserves other runs' files."""

import os
from collections import Counter
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from motorbook.session import (
    parallel_map,
    materialize,
    scratch_scope,
    get_shared_folder,
    temporary_workspace,
)
from motorbook.sources.files import Journal
from tests.support import assert_same_rows, to_sorted_rows, stopped_before_commit


def ids(df) -> list[int]:
    return sorted(row[0] for row in to_sorted_rows(df.select("id")))


def test_interrupted_write_preserves_previous_version(spark, warehouse):
    with pytest.raises(LookupError):
        warehouse.read("numbers")
    warehouse.table("numbers").replace(spark.range(3))
    with stopped_before_commit("numbers"):
        warehouse.table("numbers").replace(spark.range(9))
    assert ids(warehouse.read("numbers")) == [0, 1, 2]
    [orphaned_folder] = warehouse.unused_folders()
    assert spark.read.parquet(orphaned_folder).count() == 9


def test_append_is_idempotent_and_compacts_batch_folders(spark, warehouse):
    warehouse = replace(warehouse, batches_per_folder=3)
    for batch_id in (0, 1, 1, 2, 2, 3):
        warehouse.table("numbers").append(spark.range(batch_id, batch_id + 1), batch_id)
    assert ids(warehouse.read("numbers")) == [0, 1, 2, 3]
    assert len(warehouse.table("numbers").folders) == 2


def test_upsert_partitions_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table("numbers", partition_by="id DIV 10")
    table.upsert_partitions(spark.range(100), lambda df: df.distinct(), 0)
    previous_folders = table.folders
    table.upsert_partitions(spark.range(99, 100), lambda df: df.distinct(), 1)
    assert len(previous_folders.items() - table.folders.items()) == 1

    repartitioned_table = warehouse.table("numbers", partition_by="id DIV 7")
    repartitioned_table.upsert_partitions(
        spark.range(99, 101), lambda df: df.distinct(), 2
    )
    assert ids(warehouse.read("numbers")) == list(range(101))


@pytest.mark.parametrize(("fold_share", "is_folded"), [(0.0, True), (1.0, False)])
def test_upsert_results_are_unchanged_by_compaction(
    spark, warehouse, fold_share, is_folded
):
    warehouse = replace(warehouse, batches_per_folder=2, fold_share=fold_share)
    totals = Counter()
    base_folders = set()
    for batch_id, keys in enumerate(
        [(1, 2, 3, None), (1, 4), (1, None), (2, 4), (5,), (1, 5, None)]
    ):
        changes_df = spark.createDataFrame(
            pa.table({"id": pa.array(keys, pa.int64()), "total": [1] * len(keys)})
        )
        for _ in range(2):
            table = warehouse.table("sums")
            table.upsert(
                "id",
                changes_df,
                lambda df: df.groupBy("id").agg(F.sum("total").alias("total")),
                batch_id,
            )
        totals.update(keys)
        base_folders.add(table.folders["all"])
        assert_same_rows(warehouse.read("sums"), list(totals.items()))
        assert len(table.folders) <= 3
    assert (len(base_folders) > 1) == is_folded


def test_append_tracks_batch_ids_per_source_and_merges_schemas(spark, warehouse):
    warehouse.for_source("a").table("numbers").append(spark.range(1), 7)
    warehouse.for_source("b").table("numbers").append(
        spark.range(1, 2).withColumn("note", F.lit("new")), 1
    )
    warehouse.for_source("a").table("numbers").append(spark.range(9), 7)
    assert_same_rows(warehouse.read("numbers"), [(0, None), (1, "new")])


def test_run_deletes_only_its_own_old_versions(spark, warehouse):
    warehouse.table("numbers").replace(spark.range(1))
    next_run = replace(warehouse)
    for size in (2, 3, 4):
        next_run.table("numbers").replace(spark.range(size))
    assert sorted(
        spark.read.parquet(folder).count() for folder in warehouse.unused_folders()
    ) == [1, 3]


def test_routing_resumes_after_interruption_between_table_commits(spark, warehouse):
    def route_batch() -> None:
        tables = {warehouse.table(name): ["id"] for name in ("small", "large", "none")}
        warehouse.route(
            spark.range(5),
            F.when(F.col("id") < 2, "small").otherwise("large"),
            tables,
            batch_id=0,
        )

    with stopped_before_commit("large"):
        route_batch()
    route_batch()
    assert {table.name: ids(table.read()) for table in warehouse.tables()} == {
        "small": [0, 1],
        "large": [2, 3, 4],
        "none": [],
    }


def test_catalog_stays_in_sync_with_table_at_relative_path(spark, warehouse):
    warehouse = replace(
        warehouse, root=os.path.relpath(warehouse.root), database="published"
    )
    for batch_id in (0, 1):
        warehouse.table("numbers", "Some numbers").append(
            spark.range(batch_id, batch_id + 1), batch_id
        )
        assert ids(spark.table("published.numbers")) == list(range(batch_id + 1))
    assert spark.catalog.getTable("published.numbers").description == "Some numbers"

    for batch_id in (2, 3):
        old_df = spark.range(batch_id - 1, batch_id)
        new_df = spark.range(7, 8)
        warehouse.table("numbers", "Ana's").amend("id", old_df, new_df, batch_id)
    assert ids(spark.table("published.numbers")) == [0, 7, 7]
    assert spark.catalog.getTable("published.numbers").description == "Ana's"
    warehouse.table("numbers").replace(spark.range(0))
    assert [
        table.name
        for table in spark.catalog.listTables("published")
        if not table.isTemporary
    ] == ["numbers"]
    assert spark.table("published.numbers").isEmpty()


def test_replaces_catalog_table_with_missing_files(spark, warehouse):
    with temporary_workspace(spark, "test") as folder:
        replace(warehouse, root=folder, database="moved").table("numbers").replace(
            spark.range(1)
        )
    replace(warehouse, database="moved").table("numbers").replace(spark.range(2))
    assert ids(spark.table("moved.numbers")) == [0, 1]


def test_does_not_drop_managed_table_with_same_name(spark, warehouse):
    spark.range(2).write.saveAsTable("default.managed")
    with pytest.raises(ValueError, match="already has"):
        replace(warehouse, database="default").table("managed").replace(spark.range(5))
    assert ids(spark.table("default.managed")) == [0, 1]


def test_journal_reads_latest_entry_and_rejects_stale_writer(spark, tmp_path):
    stale_journal = Journal(spark, str(tmp_path))
    for number in range(1, 19):
        Journal(spark, str(tmp_path)).append({"number": number})
        assert Journal(spark, str(tmp_path)).last == {"number": number}
    with pytest.raises(FileExistsError):
        stale_journal.append({})


def test_writes_temporary_files_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    with temporary_workspace(spark, "test") as folder:
        assert Path(folder).is_relative_to(checkpoint_dir) and Path(folder).is_dir()
    assert not Path(folder).exists()


def test_scratch_scope_deletes_only_files_written_by_its_threads(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        [scoped_df] = parallel_map(spark, materialize, [spark.range(3)])
    assert not any(
        Path(path.removeprefix("file://")).exists() for path in scoped_df.inputFiles()
    )
    assert ids(unscoped_df) == [0, 1, 2]


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
