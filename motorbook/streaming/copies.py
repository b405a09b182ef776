"""Deduplicate a stream of readings, with one state entry per bucket of readings.

`dropDuplicates` looks up, stores and later evicts a state entry per reading, which costs several times as much as the
rest of the job. Here each day's readings are hash-bucketed by policy and hour, which co-locates duplicates and avoids
skew from fleet policies. A bucket stores its full readings as one newline-delimited string, and is evicted when the
watermark passes its day.
"""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Checkpointed state depends on both values, so they must not change while a checkpoint is in use.
NUM_BUCKETS = 16
_DAY_MILLISECONDS = 86_400_000


def first_copies(readings: DataFrame) -> DataFrame:
    """Emit each distinct typed reading in the micro-batch where it first appears. `timestamp` must have a watermark.

    `policy_id` and `timestamp` must be non-null. Nulls in other columns compare as equal.
    """

    def deduplicate_bucket(
        key: tuple[int, int], pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        seen_lines = state.get[0].split("\n") if state.exists else []
        new_lines = list(
            set().union(*(pdf["line"].tolist() for pdf in pdfs)).difference(seen_lines)
        )
        state.update(("\n".join(seen_lines + new_lines),))
        state.setTimeoutTimestamp(
            max(
                (int(key[0]) + 1) * _DAY_MILLISECONDS, state.getCurrentWatermarkMs() + 1
            )
        )
        if new_lines:
            yield pd.DataFrame({"line": sorted(new_lines)})

    day = F.floor(F.unix_millis("timestamp") / _DAY_MILLISECONDS)
    bucket = F.pmod(
        F.xxhash64("policy_id", F.floor(F.unix_seconds("timestamp") / 3600)),
        F.lit(NUM_BUCKETS),
    )
    bucketed_df = readings.select(
        day.alias("day"),
        bucket.alias("lane"),
        "timestamp",
        _serialize_reading().alias("line"),
    )
    deduplicated_df = bucketed_df.groupBy("day", "lane").applyInPandasWithState(
        deduplicate_bucket,
        "line string",
        "lines string",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return _deserialize_readings(deduplicated_df)


def _serialize_reading() -> Column:
    """Serialize a reading as a comma-separated line. The policy id is hex-encoded, as it may contain delimiters."""
    values = [
        F.hex("policy_id"),
        F.unix_micros("timestamp"),
        *map(F.col, ("speed", "mileage", "hard_braking_event")),
    ]
    return F.concat_ws(
        ",", *[F.coalesce(value.cast("string"), F.lit("")) for value in values]
    )


def _deserialize_readings(df: DataFrame) -> DataFrame:
    policy_id, epoch_micros, *measurements = (F.col("values")[i] for i in range(5))
    speed, mileage, braking = (F.when(value != "", value) for value in measurements)
    return df.select(F.split("line", ",").alias("values")).select(
        F.unhex(policy_id).cast("string").alias("policy_id"),
        F.timestamp_micros(epoch_micros.cast("long")).alias("timestamp"),
        speed.cast("double").alias("speed"),
        mileage.cast("double").alias("mileage"),
        braking.cast("boolean").alias("hard_braking_event"),
    )
