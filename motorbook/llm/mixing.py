"""Mix sources to target weights using Poisson resampling.

A source's sampling *rate* is the expected number of copies per document needed to reach its share of the output. Each
document's copy count is drawn from a Poisson distribution with that mean, using a hash of its id and text. Sampling
is therefore deterministic: reruns and task retries produce the same copies in the same order.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorbook.llm.corpus import configure_session, store, text_or_empty
from motorbook.operators.joins import skew_join

SIZE_EXPONENT = 0.5

# Sources with a rate above this are replicated across multiple tasks, in batches of this size.
COPIES_PER_TASK = 1000


def build_mixing_plan(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    size_exponent: float = SIZE_EXPONENT,
) -> DataFrame:
    """Compute the `size`, `target_weight` (share of the output) and sampling `rate` of each `source`.

    Size is text bytes plus one separator per document, and the target output size is `epochs` times the corpus size.
    By default, a source's weight is its size raised to `size_exponent`, which upsamples small sources. If `weights`
    is given, unlisted sources get zero weight, and weights are normalized over the sources present. Null is treated
    as a separate source.
    """
    if not all(
        0 <= value < float("inf") for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError("Weights and epochs must be finite and not negative.")
    configure_session(docs.sparkSession)
    weight = F.pow("size", size_exponent)
    if weights is not None:
        weight_cases = [
            F.when(F.col("source").eqNullSafe(source), float(value))
            for source, value in weights.items()
        ]
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    sizes = store(
        docs.groupBy("source").agg(
            F.sum(F.octet_length(text_or_empty()) + 1).alias("size")
        )
    )
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum(weight)).first()
    share = weight / (total_weight or 1.0)
    return sizes.withColumns(
        {
            "target_weight": share,
            "rate": share * epochs * (total_size or 0) / F.col("size"),
        }
    )


def mix_sources(
    docs: DataFrame,
    plan: DataFrame,
    seed: int = 0,
    copies_per_task: int = COPIES_PER_TASK,
) -> DataFrame:
    """Resample documents at the per-source rates from `build_mixing_plan`, then globally shuffle the copies.

    The result has all input columns plus a zero-based `copy` index and a `shuffle_key`, which overwrite existing
    columns with those names. It is sorted by `shuffle_key` across partitions. Null and empty texts are sampled like
    any other. Rows with the same id (including null) and text get the same copy count and keys. Empty input gives an
    empty result.
    """
    plan = plan.select("source", "rate").filter(F.col("rate") > 0)
    packed = docs.drop("copy", "shuffle_key").select(
        "source", F.struct("*").alias("row")
    )
    n_copies = poisson_quantile(
        _bits_to_uniform(F.xxhash64("row.doc_id", "row.text", F.lit(seed))),
        F.col("rate"),
    )

    def build_copy_batches(rates: DataFrame) -> DataFrame:
        with_counts = skew_join(
            packed, rates, ["source"], "inner", match_nulls=True
        ).select("row", n_copies.alias("count"))
        return with_counts.withColumn(
            "first", F.explode(F.sequence(F.lit(0), "count", F.lit(copies_per_task)))
        )

    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_high_rate = F.col("rate") > copies_per_task
    batches = build_copy_batches(plan.filter(~is_high_rate))
    if not plan.filter(is_high_rate).isEmpty():
        batches = batches.union(
            build_copy_batches(plan.filter(is_high_rate)).repartition(
                n_partitions, "row.doc_id", "first"
            )
        )

    copy_indices = F.sequence(
        "first", F.least(F.col("first") + copies_per_task, "count") - 1
    )
    copies = batches.filter(F.col("first") < F.col("count")).select(
        "row.*", F.explode(copy_indices).alias("copy")
    )
    keyed = copies.withColumn(
        "shuffle_key",
        F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed), "copy"), 1),
    )
    # Keys are uniform, so equal-width ranges give balanced partitions without a sampling pass to find range bounds.
    partition_id = F.floor(
        _bits_to_uniform(F.shiftleft("shuffle_key", 1)) * n_partitions
    ).cast("int")
    return keyed.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key", "doc_id"
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds `probability`. Requires a positive `mean`.

    Terms are computed in log space because the first ones underflow for means above about 700.
    """

    def make_state(log_term: Column, remaining: Column, count: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"),
            remaining.alias("remaining"),
            count.cast("long").alias("count"),
        )

    def update_state(acc: Column, k: Column) -> Column:
        remaining = acc["remaining"] - F.exp(acc["log_term"])
        log_term = acc["log_term"] + F.log(mean / k)
        return make_state(
            log_term, remaining, F.when(remaining >= 0, k).otherwise(acc["count"])
        )

    # The tail probability beyond this bound is below double precision.
    k_values = F.sequence(F.lit(1), F.ceil(mean + 9 * F.sqrt(mean) + 12))
    return F.aggregate(
        k_values,
        make_state(-mean, probability, F.lit(0)),
        update_state,
        lambda acc: acc["count"],
    )


def _bits_to_uniform(bits: Column) -> Column:
    """Map the top 53 bits of a long to a double in [0, 1)."""
    return F.shiftrightunsigned(bits, 11) / float(1 << 53)
