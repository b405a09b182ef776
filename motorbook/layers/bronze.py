"""Bronze layer: typed records with data quality flags. No rows are dropped and unknown columns pass through.

The `type_*` functions are row-level transformations, so streaming and incremental jobs reuse them. The `bronze_*`
functions add the quality flags, some of which require the full table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorbook.functions import parsing
from motorbook.functions.common import built_once, is_blank, all_not_null
from motorbook.functions.json_text import parse_object
from motorbook.functions.parsing import (
    parse_boolean,
    parse_date,
    parse_integer,
    parse_number,
    parse_timestamp,
)
from motorbook.functions.rules import has_valid_term, has_valid_credit_score
from motorbook.operators.dedup import flag_duplicates
from motorbook.operators.frames import (
    with_column_no_pushdown,
    rename_conflicting_columns,
)
from motorbook.sources.feeds import (
    ADDRESS_FIELDS,
    CLAIMS,
    CUSTOMERS,
    PAYOUTS,
    POLICIES,
    TELEMATICS,
    Feed,
)

# Flags that require the full table, each mapped to the key columns expected to be unique.
DUPLICATE_FLAGS = {
    CUSTOMERS: {"is_duplicate_customer": ["customer_id"]},
    POLICIES: {
        "is_duplicate_policy": ["policy_id"],
        "has_overlapping_policies": ["customer_id", "vehicle_id"],
    },
    CLAIMS: {"is_duplicate_claim": ["claim_id"]},
    PAYOUTS: {},
    TELEMATICS: {},
}


def parse_address(column: str) -> Column:
    """Parse an address into a struct: null for null or blank input, four null fields if it isn't a JSON object."""
    empty_address = F.struct(
        *[F.lit(None).cast("string").alias(field) for field in ADDRESS_FIELDS]
    )
    return F.when(
        ~is_blank(column),
        F.coalesce(parse_object(column, ADDRESS_FIELDS), empty_address),
    )


@built_once
def _build_field_casts() -> dict[str, Column]:
    """Build the cast expressions for the five feeds. IDs and other unlisted fields keep their raw values."""
    date_fields = ("dob", "start_date", "end_date", "filed_date", "payment_date")
    numeric_fields = (
        "premium_amount",
        "coverage_limit",
        "claim_amount",
        "amount_paid",
        "speed",
        "mileage",
    )
    categorical_fields = ("policy_type", "status", "claim_type", "payment_method")
    return {
        **{field: parse_date(field) for field in date_fields},
        **{field: parse_number(field) for field in numeric_fields},
        **{field: F.upper(field) for field in categorical_fields},
        "incident_date": parse_date("incident_date", parsing.INCIDENT_DATE_FORMATS),
        "updated_at": parse_timestamp("updated_at", parsing.UPDATE_TIME_FORMATS),
        "timestamp": parse_timestamp("timestamp", parsing.READING_TIME_FORMATS),
        "credit_score": parse_integer("credit_score"),
        "hard_braking_event": parse_boolean("hard_braking_event"),
    }


def _cast_fields(raw: DataFrame, feed: Feed, **columns: Column) -> DataFrame:
    return raw.withColumns(
        {
            field: expr
            for field, expr in _build_field_casts().items()
            if field in feed.fields
        }
        | columns
    )


def type_customers(raw: DataFrame) -> DataFrame:
    return _cast_fields(
        rename_conflicting_columns(raw, ["address_struct"], "extra_"),
        CUSTOMERS,
        address_struct=parse_address("address"),
    )


def type_policies(raw: DataFrame) -> DataFrame:
    return _cast_fields(raw, POLICIES)


def type_claims(raw: DataFrame, repair_incident_dates: bool = False) -> DataFrame:
    if repair_incident_dates:
        return _cast_fields(
            raw,
            CLAIMS,
            incident_date=parse_date(
                "incident_date", parsing.REPAIRED_INCIDENT_DATE_FORMATS
            ),
        )
    return _cast_fields(raw, CLAIMS)


def type_payouts(raw: DataFrame) -> DataFrame:
    return _cast_fields(raw, PAYOUTS)


def type_readings(raw: DataFrame) -> DataFrame:
    return _cast_fields(raw, TELEMATICS)


FEED_PARSERS = {
    CUSTOMERS: type_customers,
    POLICIES: type_policies,
    CLAIMS: type_claims,
    PAYOUTS: type_payouts,
    TELEMATICS: type_readings,
}


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the typed readings that have a policy ID and a valid timestamp."""
    parsed = with_column_no_pushdown(
        readings.filter(all_not_null("policy_id")), "timestamp", F.col("timestamp")
    )
    return parsed.filter(all_not_null("timestamp"))


def with_flags(df: DataFrame, flags: Mapping[str, Column | Sequence[str]]) -> DataFrame:
    """Add a boolean column per flag, defined by a row-level condition or by key columns to check for duplicates."""
    flagged = rename_conflicting_columns(df, flags, "extra_")
    for name, rule in flags.items():
        if isinstance(rule, Column):
            flagged = flagged.withColumn(name, rule)
        else:
            flagged = flag_duplicates(flagged, rule, name, among=df)
    return flagged


def negative_value_flags(*columns: str) -> dict[str, Column]:
    """Build a negative-value flag per column. Flags are null where the value is missing or unparseable."""
    return {f"invalid_{column}": F.col(column) < 0 for column in columns}


def is_missing_with_companion(column: str, companion_column: str) -> Column:
    """Check whether `column` is null while `companion_column` is not."""
    return ~all_not_null(column) & all_not_null(companion_column)


def bronze_customers(raw: DataFrame, strict_address: bool = False) -> DataFrame:
    """Build bronze customers. Only blank addresses are flagged; `strict_address` flags any that isn't a JSON object."""
    if strict_address:
        invalid_address = (
            all_not_null("address") & parse_object("address", ADDRESS_FIELDS).isNull()
        )
    else:
        invalid_address = is_missing_with_companion("address_struct", "address")
    flags = {
        **DUPLICATE_FLAGS[CUSTOMERS],
        "invalid_credit_score": ~has_valid_credit_score(),
        "invalid_dob": is_missing_with_companion("dob", "updated_at"),
        "invalid_address_json": invalid_address,
    }
    return with_flags(type_customers(raw), flags)


def bronze_policies(raw: DataFrame) -> DataFrame:
    """Build bronze policies. `has_overlapping_policies` flags duplicate customer-vehicle pairs regardless of dates."""
    duplicate_flag, overlap_flag = DUPLICATE_FLAGS[POLICIES].items()
    invalid_flags = negative_value_flags("premium_amount", "coverage_limit") | {
        "invalid_policy_dates": ~has_valid_term()
    }
    return with_flags(
        type_policies(raw), dict([duplicate_flag, *invalid_flags.items(), overlap_flag])
    )


def bronze_claims(raw: DataFrame, repair_incident_dates: bool = False) -> DataFrame:
    """Build bronze claims. `repair_incident_dates` parses 02-15-2024 as Feb 15; by default 15 is the day of year."""
    flags = {
        **DUPLICATE_FLAGS[CLAIMS],
        **negative_value_flags("claim_amount"),
        "invalid_incident_date": is_missing_with_companion(
            "incident_date", "filed_date"
        ),
    }
    return with_flags(type_claims(raw, repair_incident_dates), flags)


def bronze_payouts(raw: DataFrame) -> DataFrame:
    """Build bronze payouts. Payments have no primary key, so there is no duplicate flag."""
    flags = negative_value_flags("amount_paid") | {
        "invalid_payment_date": ~all_not_null("payment_date")
    }
    return with_flags(type_payouts(raw), flags)


def bronze_iot_telematics(raw: DataFrame) -> DataFrame:
    """Build bronze telematics. The logic is row-level with no shuffle, so it also accepts a streaming DataFrame."""
    flags = negative_value_flags("speed", "mileage") | {
        "invalid_timestamp": ~all_not_null("timestamp")
    }
    return with_flags(type_readings(raw), flags)
