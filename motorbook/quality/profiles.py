"""Profile how raw strings are parsed. Bronze keeps only the parsed values, so these reports use the raw records."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorbook.functions import parsing
from motorbook.functions.common import all_of, is_blank, all_not_null, sum_where
from motorbook.functions.json_text import parse_object_verbatim
from motorbook.functions.parsing import (
    DATE_FORMATS,
    parse_boolean,
    parse_date,
    parse_integer,
    parse_number,
)
from motorbook.layers.silver import ADDRESS_COLUMNS
from motorbook.operators.frames import with_column_no_pushdown, union_all
from motorbook.sources.feeds import (
    ADDRESS_FIELDS,
    CLAIMS,
    CUSTOMERS,
    PAYOUTS,
    POLICIES,
    TELEMATICS,
    Feed,
)

RawFeedReader = Callable[[Feed], DataFrame]

DATE_COLUMNS = {
    CUSTOMERS: ("dob",),
    POLICIES: ("start_date", "end_date"),
    CLAIMS: ("incident_date", "filed_date"),
    PAYOUTS: ("payment_date",),
}
TIME_COLUMNS = {
    CUSTOMERS: ("updated_at", parsing.UPDATE_TIME_FORMATS),
    TELEMATICS: ("timestamp", parsing.READING_TIME_FORMATS),
}
CAST_COLUMNS = {
    CUSTOMERS: {"credit_score": parse_integer},
    POLICIES: {"premium_amount": parse_number, "coverage_limit": parse_number},
    CLAIMS: {"claim_amount": parse_number},
    PAYOUTS: {"amount_paid": parse_number},
    TELEMATICS: {
        "speed": parse_number,
        "mileage": parse_number,
        "hard_braking_event": parse_boolean,
    },
}


def _with_parse_outcome(
    df: DataFrame, candidates: Mapping[str, Column], parsed_value: Column
) -> DataFrame:
    """Add the parsed `value` and an `outcome` column: the first matching format, "missing" or "unreadable"."""
    matched_formats = [
        F.when(candidate.isNotNull(), name) for name, candidate in candidates.items()
    ]
    outcome = F.coalesce(
        F.when(F.isnull("text"), "missing"), *matched_formats, F.lit("unreadable")
    )
    return df.withColumns({"outcome": outcome, "value": parsed_value})


def profile_date_formats(read_raw: RawFeedReader) -> DataFrame:
    """Return the row count, date range and number of ambiguous day/month values per date column and format.

    Date columns have low cardinality, so identical strings are aggregated first and each is parsed once.
    """
    raw_dates = union_all(
        read_raw(feed).unpivot([], list(names), "column_name", "text")
        for feed, names in DATE_COLUMNS.items()
    )
    candidates = {
        pattern: (
            value
            if pattern in DATE_FORMATS
            else F.when(F.col("column_name") == "incident_date", value)
        )
        for pattern, value in parsing.parse_date_candidates(
            "text", parsing.INCIDENT_DATE_FORMATS
        ).items()
    }
    is_ambiguous = candidates["MM/dd/yyyy"] != candidates["dd/MM/yyyy"]
    return (
        _with_parse_outcome(
            raw_dates.groupBy("column_name", "text").count(),
            candidates,
            F.coalesce(*candidates.values()),
        )
        .groupBy("column_name", "outcome")
        .agg(
            F.sum("count").alias("row_count"),
            sum_where(is_ambiguous, "count").alias("ambiguous_count"),
            F.min("value").alias("min_date"),
            F.max("value").alias("max_date"),
        )
    )


def profile_time_formats(read_raw: RawFeedReader) -> DataFrame:
    """Return the row count, time range and number of values later than `landed_at` per timestamp column and format."""
    parsed_df = union_all(
        _with_parse_outcome(
            read_raw(feed).select(
                F.lit(name).alias("column_name"), F.col(name).alias("text"), "landed_at"
            ),
            parsing.parse_timestamp_candidates("text", formats),
            parsing.parse_timestamp("text", formats),
        )
        for feed, (name, formats) in TIME_COLUMNS.items()
    )
    return parsed_df.groupBy("column_name", "outcome").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("value") > F.col("landed_at")).alias("future_count"),
        F.min("value").alias("min_time"),
        F.max("value").alias("max_time"),
    )


def cast_audit(read_raw: RawFeedReader) -> DataFrame:
    """Count missing, unparseable and parsed values per numeric or boolean column, with the most common invalid value."""

    def check_cast(name: str, parse: Callable[[str], Column]) -> Column:
        bad_text = F.when(parse(name).isNull(), F.col(name)).alias("bad_text")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.isnull(name).alias("is_missing"),
            bad_text,
        )

    cast_results = union_all(
        read_raw(feed).select(
            F.inline(
                F.array(*[check_cast(name, parse) for name, parse in parsers.items()])
            )
        )
        for feed, parsers in CAST_COLUMNS.items()
    )
    # Add a zero count for every column so that the columns of an empty feed still appear in the report.
    column_names = F.lit(
        [name for parsers in CAST_COLUMNS.values() for name in parsers]
    )
    zero_counts = cast_results.sparkSession.range(1).select(
        F.explode(column_names).alias("column_name"), F.col("id").alias("count")
    )
    counts = union_all(
        [
            cast_results.groupBy("column_name", "is_missing", "bad_text").count(),
            zero_counts,
        ]
    )

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("count")).otherwise(0)

    is_unparseable = all_not_null("bad_text")
    return counts.groupBy("column_name").agg(
        F.sum(row_count_if(F.col("is_missing"))).alias("missing_count"),
        F.sum(row_count_if(is_unparseable)).alias("unreadable_count"),
        F.sum(row_count_if(~F.col("is_missing") & ~is_unparseable)).alias(
            "readable_count"
        ),
        F.min(F.when(is_unparseable, F.struct(-F.col("count"), "bad_text")))[
            "bad_text"
        ].alias("commonest_unreadable"),
        F.max(row_count_if(is_unparseable)).alias("commonest_count"),
    )


def validate_addresses(raw_customers: DataFrame) -> DataFrame:
    """Flatten each address into four columns and classify it as missing, blank, malformed, incomplete or ok."""
    parsed_df = with_column_no_pushdown(
        raw_customers, "_parts", parse_object_verbatim("address", ADDRESS_FIELDS)
    )
    address_parts = {
        column: F.col("_parts")[field]
        for column, field in zip(ADDRESS_COLUMNS, ADDRESS_FIELDS)
    }
    status = (
        F.when(F.isnull("address"), "missing")
        .when(is_blank("address"), "blank")
        .when(F.isnull("_parts"), "malformed")
        .when(all_of(part != "" for part in address_parts.values()), "ok")
        .otherwise("incomplete")
    )
    columns = [part.alias(column) for column, part in address_parts.items()]
    return parsed_df.select(
        "customer_id", "landed_at", *columns, status.alias("verdict")
    )


def incident_date_repairs(raw_claims: DataFrame) -> DataFrame:
    """The claims whose incident date changes if 02-15-2024 is read as month and day, not month and day of year."""
    # Only strings of this shape can match the pattern that differs between the two format lists.
    candidate_claims = raw_claims.filter(F.col("incident_date").like("__-__-____"))
    parsed_df = candidate_claims.select(
        "claim_id",
        "policy_id",
        F.col("incident_date").alias("raw_text"),
        parse_date("incident_date", parsing.INCIDENT_DATE_FORMATS).alias("stored_date"),
        parse_date("incident_date", parsing.REPAIRED_INCIDENT_DATE_FORMATS).alias(
            "repaired_date"
        ),
    )
    return parsed_df.filter(~F.col("stored_date").eqNullSafe(F.col("repaired_date")))
