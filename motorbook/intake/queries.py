"""Predefined ingestion jobs. `source_dir` is a landing directory or an archive of raw lines."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorbook.incremental.queries import get_landing_year_filters
from motorbook.intake.evolution import load_lines, read_stored_scalars
from motorbook.intake.lines import (
    infer_schemas,
    quarantine_invalid_lines,
    read_records,
    store_extra_fields,
)
from motorbook.intake.load_once import FILE_KEY, load_new_files
from motorbook.operators.joins import skew_join
from motorbook.plans.refresh import open_warehouse
from motorbook.session import temporary_workspace
from motorbook.sources.feeds import CLAIMS, FEEDS
from motorbook.sources.landing import LINES_SCHEMA, read_lines
from motorbook.sources.warehouse import Warehouse

FIRST_RUN_AT = datetime(2025, 1, 1, tzinfo=timezone.utc)


def landing_claims_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse landed lines into typed claims, retaining corrupt records and source metadata."""
    return read_records(read_lines(spark, source_dir), CLAIMS).drop("landed_at")


def landing_quarantine(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the invalid landed lines with their rejection reason.

    Valid lines are written to one directory per feed under `accepted` in the output directory.
    """
    warehouse = (
        open_warehouse(spark, output_dir) if output_dir else Warehouse.scratch(spark)
    )
    return quarantine_invalid_lines(
        read_lines(spark, source_dir), f"{warehouse.root}/accepted", warehouse
    )


def landing_schema_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the schema of each landing directory: its fields, their types and when each first appeared."""
    return infer_schemas(read_lines(spark, source_dir))


def landing_extra_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the values of all source fields that are not in the declared schemas."""
    return store_extra_fields(read_lines(spark, source_dir), Warehouse.scratch(spark))


def landing_load_once(
    spark: SparkSession, source_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Return the file ledger after an initial partial load, a full load and an idempotent rerun."""
    lines = read_lines(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    initial_files = (
        lines.filter(F.col("landed_at") < first_run_at).select(*FILE_KEY).distinct()
    )
    load_new_files(skew_join(lines, initial_files, FILE_KEY, "left_semi"), warehouse)
    load_new_files(lines, warehouse)
    return load_new_files(lines, warehouse)


def bronze_schema_evolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load lines into bronze one year at a time and return the typed values of all undeclared fields."""
    lines = read_lines(spark, source_dir).filter(F.col("folder").isin(*FEEDS))
    warehouse = Warehouse.scratch(spark)
    for year, year_filter in (
        get_landing_year_filters(lines) or {1970: F.lit(True)}
    ).items():
        with temporary_workspace(spark, "landing") as landing_dir:
            # Stage each line wrapped in a JSON object to preserve its source file name and line number.
            lines.filter(year_filter).write.partitionBy("folder").json(
                landing_dir, "append"
            )
            load_lines(warehouse, spark.read.json(landing_dir, LINES_SCHEMA), year)
    return read_stored_scalars(warehouse)
