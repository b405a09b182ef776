"""Spark session configuration, shared scratch storage and helpers for running actions concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from motorbook.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Applied only to keys that aren't already set on the session.
SQL_DEFAULTS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing costs far more than I/O, so split even files of a few megabytes across several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Let AQE choose the partition count of a cached batch based on its size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Pre-aggregate readings into partial sessions to reduce shuffle volume for fleet policies.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # A day of readings doesn't fit in executor heap memory, so keep streaming state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings for applications started by `build_session`.
LAUNCH_SETTINGS = {
    "spark.ui.enabled": "false",
    # Every AQE update sends the full plan description to listeners, which is slow in the default format.
    "spark.sql.ui.explainMode": "simple",
    # Beyond 2000 shuffle partitions Spark reports average block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One build or merge generates more than the default 100 cached classes, forcing the next to recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_scratch_folders: ContextVar[list[Folder]] = ContextVar("scratch_folders")


def build_session(
    app_name: str = "motorbook", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession configured for this library."""
    builder = SparkSession.builder.appName(app_name).config(
        map=LAUNCH_SETTINGS | (settings or {})
    )
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL defaults and set the time zone to UTC, which feed timestamps and all date boundaries use."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="motorbook-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/motorbook/{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_workspace(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield the path of a new scratch folder under the shared folder, and delete it on exit."""
    folder = Folder(spark, new_scratch_path(spark, label))
    folder.create()
    try:
        yield folder.path
    finally:
        folder.delete()


def get_compression_codec(spark: SparkSession) -> str:
    """Return the Parquet codec for full tables: the session's if set, else zstd (better compression than Snappy)."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write `rows` to Parquet in the shared folder and read them back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate sizes for downstream
    joins. The files are deleted when the enclosing `scratch_scope` or the application exits.
    """
    folder = Folder(rows.sparkSession, new_scratch_path(rows.sparkSession, "step"))
    _scratch_folders.get([]).append(folder)
    rows.write.parquet(folder.path, compression=codec)
    folder.delete_on_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the files `materialize` wrote within the block, so no copy outlives a build or batch."""
    token = _scratch_folders.set(folders := [])
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            folder.delete()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def parallel_map(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply `action` to a small number of items, one thread each, so their Spark jobs run concurrently."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        # Wrap once per item so threads don't share, and overwrite, the same Spark local properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run a small number of independent actions concurrently and return their results."""
    return parallel_map(spark, lambda action: action(), actions)
