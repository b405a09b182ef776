"""Streaming jobs for claims and their payments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motorbook.analytics.claims import join_policy_columns
from motorbook.functions.common import positive_or_null, all_not_null
from motorbook.functions.rules import is_covered
from motorbook.incremental.upserts import add_to_bronze
from motorbook.layers import bronze
from motorbook.operators.frames import union_all
from motorbook.session import materialize
from motorbook.sources.feeds import CLAIMS, PAYOUTS, Feed
from motorbook.sources.files import Journal
from motorbook.sources.warehouse import Warehouse
from motorbook.streaming.context import LANDING_DISORDER_HOURS, StreamContext

# A payment matches a claim record if it lands within this many days before or after the record.
PAYMENT_DAYS_BEFORE = 30
PAYMENT_DAYS_AFTER = 60
BLOCK_DAYS = PAYMENT_DAYS_BEFORE + PAYMENT_DAYS_AFTER
NUM_SALT_BUCKETS = 64
MATCH_TABLE = "claim_payout_matches"
VALIDATION_TABLES = {
    "accepted_claims": "Arriving claims that agree with the policy book",
    "claims_for_review": "Arriving claims that need a person's look, and why",
}


def ingest_claims(context: StreamContext) -> list[StreamingQuery]:
    """Ingest claims into `bronze_claims`, flagging a stored row as a duplicate when its id arrives again."""

    def merge_batch(warehouse: Warehouse, raw_df: DataFrame, batch_id: int) -> None:
        add_to_bronze(
            warehouse, CLAIMS, bronze.bronze_claims(materialize(raw_df)), batch_id
        )

    return [
        context.each_batch(context.records(CLAIMS), "bronze_claims", merge_batch),
        *context.keep_unparsed(CLAIMS),
    ]


def with_verdict(claims: DataFrame, latest_policies: DataFrame) -> DataFrame:
    """Validate each claim against its policy and add `verdict`: the first failed check, or "accepted"."""
    policies = latest_policies.withColumn("is_known", F.lit(True))
    amount = F.col("claim_amount")
    verdict = (
        F.when(F.isnull("is_known"), "unknown_policy")
        .when(~all_not_null("incident_date", "start_date"), "undated")
        .when(~is_covered(), "outside_cover")
        .when(amount.isNull() | (amount < 0), "bad_amount")
        .when(amount > positive_or_null("coverage_limit"), "over_limit")
        .otherwise("accepted")
    )
    joined = join_policy_columns(
        claims,
        policies,
        "is_known",
        "start_date",
        "end_date",
        "coverage_limit",
        how="left",
    )
    return joined.select(*claims.columns, verdict.alias("verdict"))


def validate_claims(context: StreamContext) -> list[StreamingQuery]:
    """Validate each incoming claim against the warehouse's `latest_policies`, and route it by its verdict."""
    return [
        context.each_batch(
            bronze.type_claims(context.records(CLAIMS)),
            "claim_validation",
            _route_claims,
        )
    ]


def _route_claims(warehouse: Warehouse, claims: DataFrame, batch_id: int) -> None:
    validated_df = with_verdict(claims, warehouse.read("latest_policies"))
    accepted, review = (
        warehouse.table(name, comment) for name, comment in VALIDATION_TABLES.items()
    )
    target = F.when(F.col("verdict") == "accepted", accepted.name).otherwise(
        review.name
    )
    warehouse.route(
        validated_df,
        target,
        {accepted: validated_df.columns, review: validated_df.columns},
        batch_id,
    )


def find_hot_claim_ids(records: DataFrame, max_hot_keys: int = 200) -> list[str]:
    """Return the ids that account for at least 1/`max_hot_keys` of the records and at least `NUM_SALT_BUCKETS` rows."""
    counts = records.filter(all_not_null("claim_id")).groupBy("claim_id").count()
    hot_keys = counts.filter(
        F.col("count") >= max(records.count() / max_hot_keys, NUM_SALT_BUCKETS)
    )
    return sorted(row["claim_id"] for row in hot_keys.collect())


def match_payouts(
    context: StreamContext,
    busy_claims: Sequence[str] = (),
    busy_payouts: Sequence[str] = (),
    lanes: int = NUM_SALT_BUCKETS,
) -> list[StreamingQuery]:
    """Left join each claim record to the payments that land within its matching window.

    Stream-stream joins don't handle skew automatically, so the join key combines the id with a landing-time block.
    An id that is hot in one feed, such as a suspense account in the payouts, is also salted into `lanes` buckets, and
    its records in the other feed are replicated to every bucket. The first run detects hot ids in the files landed
    so far. Any run can add more through `busy_claims` and `busy_payouts`.
    """
    layout = _resolve_salt_layout(
        context, {CLAIMS: busy_claims, PAYOUTS: busy_payouts}, lanes
    )
    claims, payouts = (
        _read_salted_feed(context, feed, **layout) for feed in (CLAIMS, PAYOUTS)
    )
    claims = claims.select(
        "cell",
        "record",
        "copies",
        "claim_id",
        F.col("landed_at").alias("claim_landed_at"),
        "status",
    )
    payouts = payouts.select(
        F.col("cell").alias("payout_cell"),
        F.col("landed_at").alias("payout_landed_at"),
        "payment_date",
        "amount_paid",
    )
    before, after = (
        F.expr(f"INTERVAL {days} DAYS")
        for days in (PAYMENT_DAYS_BEFORE, PAYMENT_DAYS_AFTER)
    )
    in_window = F.col("payout_landed_at").between(
        F.col("claim_landed_at") - before, F.col("claim_landed_at") + after
    )
    joined = claims.join(
        payouts, (F.col("cell") == F.col("payout_cell")) & in_window, "left"
    )
    return [
        context.each_batch(
            joined.drop("cell", "payout_cell"), MATCH_TABLE, _store_matches
        )
    ]


def _resolve_salt_layout(
    context: StreamContext, explicit_keys: Mapping[Feed, Sequence[str]], lanes: int
) -> dict:
    """Return the number of salt buckets and, per feed, each hot id with the first time block in which it is salted.

    The join state depends on both, so they are persisted. An id added later is salted starting from the first
    block beyond the matching window of every record landed so far.
    """
    journal = Journal(
        context.spark, f"{context.warehouse.root}/_streams/{MATCH_TABLE}_layout"
    )
    if not journal.last:
        initial_keys = {
            feed.name: [*ids, *find_hot_claim_ids(context.landed(feed))]
            for feed, ids in explicit_keys.items()
        }
        journal.append(
            {
                "busy": {
                    name: dict.fromkeys(ids, -(2**31))
                    for name, ids in initial_keys.items()
                },
                "lanes": lanes,
            }
        )
    hot_keys = journal.last["busy"]
    if any(
        set(ids) - hot_keys[feed.name].keys() for feed, ids in explicit_keys.items()
    ):
        landing_times = union_all(
            context.landed(feed).select("landed_at") for feed in explicit_keys
        )
        next_block = (
            landing_times.agg(F.max(_get_time_block(PAYMENT_DAYS_AFTER))).first()[0]
            or 0
        ) + 1
        hot_keys = {
            feed.name: dict.fromkeys(ids, next_block) | hot_keys[feed.name]
            for feed, ids in explicit_keys.items()
        }
        journal.append(journal.last | {"busy": hot_keys})
    return journal.last


def _get_time_block(days_after_landing: int) -> Column:
    return F.floor(
        (F.unix_seconds("landed_at") + days_after_landing * 86_400)
        / (BLOCK_DAYS * 86_400)
    )


def _read_salted_feed(
    context: StreamContext,
    feed: Feed,
    busy: Mapping[str, Mapping[str, int]],
    lanes: int,
) -> DataFrame:
    """Stream the feed's typed records with a salted join key, `cell`: time block, claim salt, payout salt and id.

    Each claim is replicated to the two blocks in which its payments can land. Matching records share exactly one
    join key. A record with a null id gets a unique key.
    """

    def get_bucket_count(side: Feed, block: Column) -> Column:
        hot_key_conditions = [
            (F.col("claim_id") == key) & (block >= start)
            for key, start in busy[side.name].items()
        ]
        return F.coalesce(
            *[F.when(condition, lanes) for condition in hot_key_conditions], F.lit(1)
        )

    def build_block_keys(block: Column) -> Column:
        def build_join_key(salt: Column) -> Column:
            salts = {
                other_feed: salt,
                feed: F.pmod(F.hash("record"), get_bucket_count(feed, block)),
            }
            return F.concat_ws("/", block, salts[CLAIMS], salts[PAYOUTS], "claim_id")

        return F.transform(
            F.sequence(F.lit(0), get_bucket_count(other_feed, block) - 1),
            build_join_key,
        )

    other_feed, day_offsets = (
        (PAYOUTS, (-PAYMENT_DAYS_BEFORE, PAYMENT_DAYS_AFTER))
        if feed == CLAIMS
        else (CLAIMS, (0,))
    )
    join_keys = F.concat(
        *[build_block_keys(_get_time_block(days)) for days in day_offsets]
    )
    records = bronze.FEED_PARSERS[feed](
        union_all([context.records(feed), context.end_marker("landed_at")])
    )
    return (
        records.withColumn("record", F.uuid())
        .withColumn(
            "cells",
            F.when(all_not_null("claim_id"), join_keys).otherwise(F.array("record")),
        )
        .select(
            *records.columns,
            "record",
            F.size("cells").alias("copies"),
            F.explode("cells").alias("cell"),
        )
        .withWatermark("landed_at", f"{LANDING_DISORDER_HOURS} hours")
    )


def _store_matches(warehouse: Warehouse, joined: DataFrame, batch_id: int) -> None:
    """Append matched pairs and unmatched claims to the match table.

    All replicas of a claim expire in the same batch; the claim is unmatched only if none of them matched.
    """
    table = warehouse.table(
        MATCH_TABLE,
        "Claim records with each payment that landed near them, or with none",
    )
    claim_cols = ["claim_id", "claim_landed_at", "status"]
    payout_cols = ["payout_landed_at", "payment_date", "amount_paid"]
    # Materialize first, even for a replayed batch: the join must run exactly once to commit its state.
    df = materialize(joined)
    matched_df = df.filter(all_not_null("payout_landed_at")).select(
        *claim_cols, *payout_cols
    )
    unmatched_counts = (
        df.filter(F.isnull("payout_landed_at"))
        .groupBy("record", "copies", *claim_cols)
        .count()
    )
    unmatched_df = unmatched_counts.filter(F.col("count") == F.col("copies")).select(
        *claim_cols
    )
    table.append(union_all([matched_df, unmatched_df]), batch_id)
