"""Command-line interface: build the tables, merge a batch, stream a feed, or run a report."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorbook.analytics import queries as analytics
from motorbook.incremental import medallion, upserts
from motorbook.incremental.erasure import erase_former_customers
from motorbook.intake import queries as intake
from motorbook.intake.evolution import load_lines
from motorbook.intake.load_once import load_landing_folder
from motorbook.models import queries as models
from motorbook.operators.quantiles import DEFAULT_RANK_ERROR
from motorbook.plans import refresh
from motorbook.plans.tables import BRONZE_TABLES, TABLES
from motorbook.quality import queries as quality
from motorbook.session import build_session
from motorbook.sources.feeds import (
    CLAIMS,
    CUSTOMERS,
    FEEDS,
    PAYOUTS,
    POLICIES,
    TELEMATICS,
)
from motorbook.sources.landing import read_lines
from motorbook.sources.warehouse import Warehouse
from motorbook.streaming import claims, telematics
from motorbook.streaming.context import StreamContext, run

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: report
    for module in (analytics, quality, intake, models)
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if report.__module__ == module.__name__ and not name.startswith("_")
}
# Per-feed handlers for the tables a merge maintains besides the twelve built tables, or in a warehouse with no build.
INCREMENTAL_MERGES = {
    PAYOUTS: medallion.merge_payouts,
    TELEMATICS: medallion.merge_readings,
}
UPSERTS = {POLICIES: upserts.upsert_policies, CLAIMS: upserts.upsert_claims}
UPSERTS_WITHOUT_BUILD = UPSERTS | {CUSTOMERS: upserts.merge_customers}
STREAMS = {
    "bronze-telematics": telematics.ingest_readings,
    "distinct-readings": telematics.deduplicate_readings,
    "hourly-driving": telematics.track_hourly_driving,
    "policy-risk": telematics.track_policy_risk,
    "alerts": telematics.raise_alerts,
    "trips": telematics.assemble_trips,
    "bronze-claims": claims.ingest_claims,
    "claim-validation": claims.validate_claims,
    "payout-matches": claims.match_payouts,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    options.pop("command")(build_session(), **options)


def _refresh(spark: SparkSession, **options) -> None:
    """Build the bronze, silver and gold tables from the five feeds."""
    print("Built:", *refresh.full_refresh(spark, **options))


def _resume(spark: SparkSession, output_dir: str) -> None:
    """Resume an interrupted build."""
    print("Built:", *refresh.resume_build(spark, output_dir))


def _refresh_feeds(spark: SparkSession, output_dir: str, feeds: list[str]) -> None:
    """Rebuild only the tables that depend on the given feeds."""
    print("Built:", *refresh.refresh_feeds(spark, output_dir, feeds))


def _refresh_gold(spark: SparkSession, output_dir: str) -> None:
    """Rebuild the gold tables from the stored fact tables."""
    gold_tables = [name for name, spec in TABLES.items() if spec.layer == "gold"]
    print("Built:", *refresh.refresh_tables(spark, output_dir, gold_tables))


def _load(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Load new landing files, skipping duplicates and files that were already loaded."""
    ledger = load_landing_folder(input_dir, refresh.open_warehouse(spark, output_dir))
    runs = ledger.groupBy("run_no").agg(
        F.count("*").alias("files"),
        F.count("copy_of").alias("copies"),
        F.sum("rows_loaded").alias("rows_loaded"),
    )
    runs.orderBy(F.desc("run_no")).show()


def _load_typed(
    spark: SparkSession, input_dir: str, output_dir: str, batch_id: int
) -> None:
    """Load one new batch from a folder into bronze tables, adding typed columns for undeclared fields."""
    load_lines(
        refresh.open_warehouse(spark, output_dir),
        read_lines(spark, input_dir),
        batch_id,
    )


def _merge(
    spark: SparkSession,
    feed: str,
    input_dir: str,
    output_dir: str,
    input_format: str,
    batch_id: int,
) -> None:
    """Merge a folder containing one new batch of a feed, or of all feeds, into the stored tables."""
    warehouse = refresh.open_warehouse(spark, output_dir).for_source(feed)
    is_built = refresh.has_builds(spark, output_dir)
    read_feed = partial(
        refresh.INPUT_READERS[input_format], spark, input_dir, with_unknown=True
    )
    batch = {
        feed_spec: read_feed(feed_spec)
        for name, feed_spec in FEEDS.items()
        if feed in (name, "all")
    }
    if not is_built:
        for feed_spec, raw_df in batch.items():
            upserts.add_to_bronze(
                warehouse,
                feed_spec,
                TABLES[BRONZE_TABLES[feed_spec]].build(raw_df),
                batch_id,
            )
    elif FEEDS.get(feed) in INCREMENTAL_MERGES:
        INCREMENTAL_MERGES[FEEDS[feed]](warehouse, batch[FEEDS[feed]], batch_id)
    else:
        medallion.load_batch(warehouse, batch, batch_id)
    for feed_spec, upsert in (UPSERTS if is_built else UPSERTS_WITHOUT_BUILD).items():
        if feed_spec in batch:
            upsert(warehouse, batch[feed_spec], batch_id)


def _erase(spark: SparkSession, output_dir: str, retention_date: date) -> None:
    """Erase customers whose policies all ended before the retention date, with their claims, payments and readings."""
    for folder in erase_former_customers(
        refresh.open_warehouse(spark, output_dir), retention_date
    ):
        print("May still hold erased records:", folder)


def _stream(
    spark: SparkSession,
    job: str,
    input_dir: str,
    output_dir: str,
    input_format: str,
    **options,
) -> None:
    """Run a streaming job on the landing folders."""
    hot_key_options = _validate_job_options(
        STREAMS[job],
        job,
        {name: options.pop(name) for name in ("busy_claims", "busy_payouts")},
    )
    warehouse = refresh.open_warehouse(spark, output_dir)
    run(
        partial(STREAMS[job], **hot_key_options),
        StreamContext(input_dir, warehouse, file_format=input_format, **options),
    )


def _report(
    spark: SparkSession, name: str, source_dir: str, output_dir: str | None, **options
) -> None:
    """Run a report or a model, and show its first rows or store it as a table."""
    if "output_dir" in inspect.signature(REPORTS[name]).parameters:
        if not output_dir:
            raise SystemExit(f"{name} writes further output, and needs --output-dir.")
        options["output_dir"] = output_dir
    report_df = REPORTS[name](
        spark, source_dir, **_validate_job_options(REPORTS[name], name, options)
    )
    if output_dir:
        refresh.open_warehouse(spark, output_dir).table(
            name, _get_docstring_summary(REPORTS[name])
        ).replace(report_df)
    else:
        report_df.show(truncate=40)


def _validate_job_options(job: Callable, name: str, options: dict) -> dict:
    """Return the options that are not None, exiting with an error if any is unsupported by the job."""
    provided_options = {
        option: value for option, value in options.items() if value is not None
    }
    if (
        unsupported := provided_options.keys()
        - inspect.signature(job).parameters.keys()
    ):
        raise SystemExit(f"{name} takes no {', '.join(sorted(unsupported))}.")
    return provided_options


def _status(spark: SparkSession, output_dir: str) -> None:
    """List the stored tables and any folders no longer referenced by a table."""
    warehouse = Warehouse(spark, output_dir)
    for table in warehouse.tables():
        print(f"{table.name:32} {table.read().count():>15,} rows  {table.comment}")
    for folder in warehouse.unused_folders():
        print("unused", folder)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="motorbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, **kwargs) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
            **kwargs,
        )
        subparser.set_defaults(command=handler)
        return subparser

    def add_io_arguments(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument("input_dir", help="holds the feeds")
        subparser.add_argument("output_dir", help="the warehouse")
        subparser.add_argument(
            "--input-format", choices=refresh.INPUT_READERS, default="json"
        )

    refresh_parser = add_command("refresh", _refresh)
    add_io_arguments(refresh_parser)
    refresh_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="decides which policies are active; default: today",
    )
    refresh_parser.add_argument(
        "--percentile-error",
        type=float,
        default=DEFAULT_RANK_ERROR,
        help="0 for exact percentiles",
    )
    refresh_parser.add_argument(
        "--database", help="also publish the tables in this database of Spark's catalog"
    )
    refresh_parser.add_argument(
        "--tables", nargs="+", choices=TABLES, default=list(TABLES), metavar="TABLE"
    )
    refresh_parser.add_argument(
        "--strict-address",
        action="store_true",
        help="flag malformed addresses, not only blank ones",
    )
    refresh_parser.add_argument(
        "--repair-incident-dates",
        action="store_true",
        help="read 02-15-2024 as 15 February",
    )

    add_command("resume", _resume).add_argument("output_dir")
    refresh_feeds_parser = add_command("refresh-feeds", _refresh_feeds)
    refresh_feeds_parser.add_argument("output_dir")
    refresh_feeds_parser.add_argument("feeds", nargs="+", choices=FEEDS)
    add_command("refresh-gold", _refresh_gold).add_argument("output_dir")

    load_typed_parser = add_command("load-typed", _load_typed)
    for load_parser in (add_command("load", _load), load_typed_parser):
        load_parser.add_argument("input_dir", help="holds one folder of files per feed")
        load_parser.add_argument("output_dir", help="the warehouse")

    merge_parser = add_command("merge", _merge)
    merge_parser.add_argument("feed", choices=[*FEEDS, "all"])
    add_io_arguments(merge_parser)
    for batch_parser in (merge_parser, load_typed_parser):
        batch_parser.add_argument(
            "--batch-id",
            type=int,
            required=True,
            help="must grow; a repeated id changes nothing",
        )

    erase_parser = add_command("erase", _erase)
    erase_parser.add_argument("output_dir", help="the warehouse")
    erase_parser.add_argument(
        "--retention-date", type=date.fromisoformat, required=True
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMS)
    add_io_arguments(stream_parser)
    stream_parser.add_argument(
        "--interval",
        help='such as "1 minute"; without one, the job stops when it has caught up',
    )
    stream_parser.add_argument("--max-files-per-batch", type=int)
    for feed in (CLAIMS, PAYOUTS):
        help_text = f"for payout-matches: claim ids with so many {feed.name} that several tasks should share them"
        stream_parser.add_argument(
            f"--busy-{feed.name}", nargs="+", metavar="ID", help=help_text
        )

    report_listing = "\n".join(
        f"{name:32}{_get_docstring_summary(function)}"
        for name, function in REPORTS.items()
    )
    report_parser = add_command(
        "report",
        _report,
        epilog=report_listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    report_parser.add_argument("name", choices=REPORTS, metavar="name")
    report_parser.add_argument(
        "source_dir",
        help="a built warehouse (for landing_*: a landing folder), or an archive",
    )
    report_parser.add_argument(
        "--output-dir", help="the warehouse in which to store the result"
    )
    report_parser.add_argument("--as-of", type=date.fromisoformat)
    report_parser.add_argument("--model-dir", help="a new folder for the fitted model")

    add_command("status", _status).add_argument("output_dir")
    return parser
