"""Build and write the twelve tables: run a full refresh, resume an interrupted build, or refresh selected feeds.

A build first records its settings and target tables in a journal. Each completed table is tagged with the build
number, so a later run can determine the pending tables from persisted state alone, even if an earlier build
left a complete table with the same name.
"""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorbook.functions.common import zero_if_null
from motorbook.layers.bronze import DUPLICATE_FLAGS
from motorbook.operators.frames import quoted, union_all
from motorbook.operators.quantiles import DEFAULT_RANK_ERROR
from motorbook.plans.tables import BRONZE_TABLES, TABLES, with_downstream, with_upstream
from motorbook.session import configure, parallel_map, scratch_scope
from motorbook.sources.erased import erasure_log, drop_erased_records
from motorbook.sources.feeds import FEEDS, Feed, read_archive
from motorbook.sources.files import Folder, Journal
from motorbook.sources.landing import read_landing, scan_landing
from motorbook.sources.warehouse import Warehouse

INPUT_READERS = {"json": read_landing, "parquet": read_archive}


@dataclass(frozen=True)
class BuildSpec:
    """The target tables and settings of one build."""

    tables: Sequence[str]
    input_dir: str
    input_format: str
    as_of: date
    percentile_error: float
    database: str | None = None
    strict_address: bool = False
    repair_incident_dates: bool = False
    number: int | None = None

    def read(
        self, warehouse: Warehouse, feed: Feed, with_unknown: bool = False
    ) -> DataFrame:
        """Read a feed's raw records from this build's input, excluding those erased from the warehouse."""
        raw_df = INPUT_READERS[self.input_format](
            warehouse.spark, self.input_dir, feed, with_unknown
        )
        return drop_erased_records(raw_df, feed, warehouse)

    def compute(self, name: str, *inputs: DataFrame, **options) -> DataFrame:
        """Apply a table's build function to `inputs`, using this build's settings."""
        spec = TABLES[name]
        return spec.build(
            *inputs,
            **{setting: getattr(self, setting) for setting in spec.settings},
            **options,
        )


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date | None = None,
    percentile_error: float = DEFAULT_RANK_ERROR,
    *,
    input_format: str = "json",
    database: str | None = None,
    tables: Iterable[str] = TABLES,
    strict_address: bool = False,
    repair_incident_dates: bool = False,
) -> list[str]:
    """Build the tables from the five feeds, overwriting any that exist, and return their names.

    `input_dir` contains one JSON Lines directory per feed, or the feed archive if `input_format` is "parquet".
    `as_of` defaults to today (UTC). A `percentile_error` of 0 gives exact quartiles and medians. `tables`
    limits the build to the given tables and their upstream dependencies. See `layers.bronze` for
    `strict_address` and `repair_incident_dates`.
    """
    if input_format not in INPUT_READERS:
        raise ValueError(
            f"The input format must be one of {', '.join(INPUT_READERS)}, not {input_format}."
        )
    as_of = as_of or datetime.now(timezone.utc).date()
    input_dir = Folder(spark, input_dir).full_path
    build = BuildSpec(
        with_upstream(tables),
        input_dir,
        input_format,
        as_of,
        percentile_error,
        database,
    )
    register_build(
        spark,
        output_dir,
        replace(
            build,
            strict_address=strict_address,
            repair_incident_dates=repair_incident_dates,
        ),
    )
    return resume_build(spark, output_dir)


def refresh_feeds(
    spark: SparkSession, output_dir: str, feeds: Iterable[str]
) -> list[str]:
    """Rebuild only the tables that depend on the named feeds."""
    return refresh_tables(
        spark, output_dir, [BRONZE_TABLES[FEEDS[feed_name]] for feed_name in feeds]
    )


def refresh_tables(
    spark: SparkSession, output_dir: str, tables: Iterable[str]
) -> list[str]:
    """Rebuild the given tables and all downstream tables, using the last build's settings.

    Any tables still pending from the last build are also built. Returns the names of the tables written.
    """
    return rebuild(open_warehouse(spark, output_dir), tables)


def rebuild(warehouse: Warehouse, tables: Iterable[str]) -> list[str]:
    """Rebuild tables as `refresh_tables` does, using an already open warehouse."""
    last_build = get_last_build(warehouse.spark, warehouse.root)
    affected_tables = with_downstream(tables) + get_pending_tables(
        warehouse, last_build
    )
    target_tables = [
        name
        for name in with_upstream(affected_tables)
        if name in affected_tables or not warehouse.table(name).exists
    ]
    register_build(
        warehouse.spark, warehouse.root, replace(last_build, tables=target_tables)
    )
    return _build_pending_tables(warehouse, TABLES)


def resume_build(
    spark: SparkSession, output_dir: str, tables: Iterable[str] = TABLES
) -> list[str]:
    """Resume the last build for `tables` and their dependencies, and return the names of the tables written."""
    return _build_pending_tables(open_warehouse(spark, output_dir), tables)


def write_in_dependency_order(
    spark: SparkSession, write_table: Callable[[str], None], tables: Iterable[str]
) -> None:
    """Call `write_table` for each table in parallel, starting each as soon as its input tables are written."""
    futures = {name: Future() for name in tables}

    def write_when_ready(name: str) -> None:
        try:
            for dependency in futures.keys() & TABLES[name].inputs:
                futures[dependency].result()
            with scratch_scope():
                write_table(name)
            futures[name].set_result(None)
        except BaseException as error:
            futures[name].set_exception(error)
            raise

    parallel_map(configure(spark), write_when_ready, futures)


def register_build(spark: SparkSession, output_dir: str, build: BuildSpec) -> None:
    """Append a build to the journal with the next build number, without writing any tables."""
    journal = _open_build_journal(spark, output_dir)
    journal.append(
        asdict(build) | {"number": journal.length + 1, "as_of": build.as_of.isoformat()}
    )


def has_builds(spark: SparkSession, output_dir: str) -> bool:
    return _open_build_journal(spark, output_dir).length > 0


def get_last_build(spark: SparkSession, output_dir: str) -> BuildSpec:
    entry = _open_build_journal(spark, output_dir).last
    if not entry:
        raise LookupError(f"No build was ever started in {output_dir}.")
    return BuildSpec(**entry | {"as_of": date.fromisoformat(entry["as_of"])})


def open_warehouse(spark: SparkSession, output_dir: str) -> Warehouse:
    """Open the warehouse in `output_dir`. Writes are published to the last build's catalog database, if any."""
    return Warehouse(
        spark, output_dir, _open_build_journal(spark, output_dir).last.get("database")
    )


def row_counts(
    spark: SparkSession, output_dir: str, tables: Iterable[str] = TABLES
) -> DataFrame:
    """Return the name, layer and current row count of each stored table."""
    warehouse = Warehouse(spark, output_dir)
    return union_all(
        warehouse.read(name).agg(
            F.lit(name).alias("table_name"),
            F.lit(TABLES[name].layer).alias("layer"),
            F.count("*").alias("row_count"),
        )
        for name in tables
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, count of true flags and control total, for reconciling two warehouses."""

    def compute_table_totals(name: str) -> DataFrame:
        df = warehouse.read(name)
        measure = TABLES[name].measure
        true_counts = [
            F.count_if(quoted(column))
            for column, dtype in df.dtypes
            if dtype == "boolean"
        ]
        control_total = zero_if_null(F.sum(measure)) if measure else F.lit(0)
        return df.agg(
            F.lit(name),
            F.count("*"),
            sum(true_counts, F.lit(0)).cast("long"),
            control_total.cast("double"),
        )

    column_names = ("table_name", "row_count", "true_count", "control_total")
    return union_all(
        totals.toDF(*column_names)
        for totals in parallel_map(warehouse.spark, compute_table_totals, TABLES)
    )


def get_pending_tables(warehouse: Warehouse, build: BuildSpec) -> list[str]:
    return [
        name for name in build.tables if warehouse.table(name).build != build.number
    ]


def _open_build_journal(spark: SparkSession, output_dir: str) -> Journal:
    return Journal(spark, f"{output_dir}/_builds")


def _read_bronze_input(warehouse: Warehouse, build: BuildSpec, feed: Feed) -> DataFrame:
    """Read a feed. Materializing parsed landing files is only worthwhile if duplicate or erasure checks reread them."""
    if (
        build.input_format == "json"
        and not DUPLICATE_FLAGS[feed]
        and not erasure_log(warehouse).exists
    ):
        return scan_landing(warehouse.spark, build.input_dir, feed)
    return build.read(warehouse, feed, with_unknown=True)


def _build_pending_tables(warehouse: Warehouse, tables: Iterable[str]) -> list[str]:
    build = get_last_build(warehouse.spark, warehouse.root)
    required_tables = with_upstream(tables)
    pending_tables = [
        name for name in get_pending_tables(warehouse, build) if name in required_tables
    ]

    def write_table(name: str) -> None:
        spec = TABLES[name]
        raw_inputs = (
            [_read_bronze_input(warehouse, build, spec.feed)] if spec.feed else []
        )
        df = build.compute(name, *raw_inputs, *map(warehouse.read, spec.inputs))
        warehouse.table(name, spec.comment).replace(df, build=build.number)

    write_in_dependency_order(warehouse.spark, write_table, pending_tables)
    return pending_tables
