"""Distributed evaluation metrics for predicted probabilities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorbook.operators.ordered import with_position


def evaluate_probabilities(
    predictions: DataFrame, keys: Sequence[str], label_col: str, probability_col: str
) -> DataFrame:
    """Compute the predicted and observed positive rates, Brier score and ROC AUC for each group.

    AUC is the probability that a random positive row outranks a random negative one. It is null if either class
    is missing.
    """
    probability = F.col(probability_col)
    row_count = F.col("rows")
    positives = F.col("positives")
    totals_by_probability = predictions.groupBy(*keys, probability_col).agg(
        F.count("*").alias("rows"),
        F.count_if(label_col).alias("positives"),
        F.sum(probability).alias("predicted"),
        F.sum((probability - F.col(label_col).cast("int")) ** 2).alias("squared_error"),
    )
    negatives = row_count - positives
    ranked = with_position(
        totals_by_probability.withColumn("negatives", negatives),
        keys,
        [probability_col],
        weight="negatives",
    )
    return (
        ranked.withColumn("wins", positives * (F.col("position") - negatives / 2))
        .groupBy(*keys)
        .agg(
            F.sum(row_count).alias("row_count"),
            (F.sum(positives) / F.sum(row_count)).alias("observed_share"),
            (F.sum("predicted") / F.sum(row_count)).alias("predicted_share"),
            (F.sum("squared_error") / F.sum(row_count)).alias("brier_score"),
            F.try_divide(
                F.try_divide(F.sum("wins"), F.sum(positives)), F.sum(negatives)
            ).alias("roc_area"),
        )
    )
