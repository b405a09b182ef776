"""Load each landing file exactly once, even if the job is rerun or the file is redelivered under another name.

The ledger acts as a write-ahead log: each run records which files to load before loading them. If a run is
interrupted in between, the next run completes the pending load before it looks for new files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorbook.functions.common import is_blank
from motorbook.intake.lines import read_records
from motorbook.operators.frames import union_all
from motorbook.operators.joins import skew_join
from motorbook.operators.ordered import MAX_UNSPLIT_GROUP_ROWS, with_position
from motorbook.session import parallel_map, materialize, scratch_scope
from motorbook.sources.feeds import FEEDS
from motorbook.sources.landing import LINES_SCHEMA, landed_files, read_files
from motorbook.sources.warehouse import Table, Warehouse

FILE_KEY = ("folder", "file_name")
LEDGER_TABLE = "landed_files"
OTHER_FOLDERS = "other"


def get_record_table(warehouse: Warehouse, folder: str) -> Table:
    """Return the table of a feed's typed records or, for `OTHER_FOLDERS`, of raw lines from all unknown folders."""
    return warehouse.table(
        f"landed_{folder}",
        "Records of the files loaded so far, with their source lines",
    )


def load_landing_folder(landing_dir: str, warehouse: Warehouse) -> DataFrame:
    """Run `load_new_files` on a folder, anti-joining its listing with the ledger to avoid opening processed files."""
    spark = warehouse.spark
    ledger = warehouse.table(LEDGER_TABLE)
    files = landed_files(spark, landing_dir)
    if ledger.exists:
        last_completed_run = ledger.last_batch - bool(
            _find_pending_folders(ledger, warehouse)
        )
        files = skew_join(
            files,
            ledger.read().filter(F.col("run_no") <= last_completed_run),
            FILE_KEY,
            "left_anti",
        )
    paths = [row["path"] for row in files.select("path").collect()]
    with scratch_scope():
        return load_new_files(
            (
                read_files(spark, paths)
                if paths
                else spark.createDataFrame([], LINES_SCHEMA)
            ),
            warehouse,
        )


def load_new_files(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load the files in `lines`, skipping duplicates and files already in the ledger, and return the ledger."""
    ledger = warehouse.table(
        LEDGER_TABLE, "Every file seen, the run that saw it, and whether it was a copy"
    )
    existing_entries = []
    if ledger.exists:
        _load_pending_batch(lines, ledger, warehouse)
        existing_entries = [ledger.read()]
        lines = skew_join(lines, ledger.read().select(*FILE_KEY), FILE_KEY, "left_anti")
    with scratch_scope():
        lines = materialize(lines)
        if not (ledger.exists and lines.isEmpty()):
            run_no = (ledger.last_batch or 0) + 1
            files = materialize(
                describe_files(lines).withColumn("run_no", F.lit(run_no))
            )
            ledger.append(_build_ledger_entries(files, existing_entries), run_no)
            _load_pending_batch(lines, ledger, warehouse)
    return ledger.read().drop("fingerprint")


def describe_files(lines: DataFrame) -> DataFrame:
    """Return each file's landing time, total and non-blank line counts, and content fingerprint.

    The fingerprint sums 180 bits of the SHA-256 hash of each line and its position. Sums are order-independent,
    so a large file never has to be collected into a single task.
    """
    numbered_df = with_position(
        lines,
        FILE_KEY,
        ["line_no"],
        slice_by=F.floor(F.col("line_no") / MAX_UNSPLIT_GROUP_ROWS),
    )
    hashed_df = numbered_df.withColumn(
        "digest", F.sha2(F.concat_ws(":", "position", "line_text"), 256)
    )
    digest_chunks = [
        F.conv(F.substring("digest", start, 15), 16, 10).cast("decimal(20,0)")
        for start in (1, 16, 31)
    ]
    return hashed_df.groupBy(*FILE_KEY).agg(
        F.min("landed_at").alias("landed_at"),
        F.count("*").alias("line_count"),
        F.count_if(~is_blank("line_text")).alias("record_count"),
        F.concat_ws("-", *[F.sum(chunk) for chunk in digest_chunks]).alias(
            "fingerprint"
        ),
    )


def _build_ledger_entries(
    files: DataFrame, existing_entries: list[DataFrame]
) -> DataFrame:
    """Build ledger rows for new files. Among identical files in a folder, only the first one seen is loaded."""
    dedup_keys = ["folder", "fingerprint"]
    original_file = F.min(F.struct("run_no", "landed_at", "file_name"))[
        "file_name"
    ].alias("original")
    files_with_original = skew_join(
        files,
        union_all([files, *existing_entries]).groupBy(*dedup_keys).agg(original_file),
        dedup_keys,
    )
    is_duplicate = F.col("original") != F.col("file_name")
    return files_with_original.select(
        *FILE_KEY,
        "landed_at",
        "run_no",
        "line_count",
        F.when(is_duplicate, F.col("original")).alias("copy_of"),
        F.when(is_duplicate, 0).otherwise(F.col("record_count")).alias("rows_loaded"),
        "fingerprint",
    )


def _find_pending_folders(ledger: Table, warehouse: Warehouse) -> list[str]:
    return [
        name
        for name in (*FEEDS, OTHER_FOLDERS)
        if not get_record_table(warehouse, name).has_batch(ledger.last_batch)
    ]


def _load_pending_batch(lines: DataFrame, ledger: Table, warehouse: Warehouse) -> None:
    """Append the files from the ledger's latest run to each record table that hasn't committed that run yet."""
    run_no = ledger.last_batch
    pending_files = (
        ledger.read()
        .filter((F.col("run_no") == run_no) & F.isnull("copy_of"))
        .select(*FILE_KEY)
    )
    pending_lines = skew_join(lines, pending_files, FILE_KEY, "left_semi")

    def load_folder(folder: str) -> None:
        if folder in FEEDS:
            df = read_records(pending_lines, FEEDS[folder])
        else:
            df = pending_lines.filter(
                ~F.col("folder").isin(*FEEDS) & ~is_blank("line_text")
            )
        get_record_table(warehouse, folder).append(df, run_no)

    parallel_map(warehouse.spark, load_folder, _find_pending_folders(ledger, warehouse))
