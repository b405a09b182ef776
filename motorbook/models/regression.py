"""Generalised linear models that tolerate missing or invalid features: training, persistence and scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorbook.functions.common import is_finite
from motorbook.session import materialize

# Maximum number of features supported by Spark's GLM solver.
MAX_SOLVER_FEATURES = 4096
# L2 regularisation strength, as the number of rows needed to move a coefficient noticeably away from 0.
RIDGE_PRIOR_ROWS = 2.0
_MIN_ESTIMATE = 1e-9


@dataclass(frozen=True)
class Regression:
    """A GLM for the mean of `label`: a probability (family "binomial") or an amount ("gamma" or "poisson").

    Unseen levels are treated as average, and rare levels are shrunk towards the average. Null categories and
    missing numeric values get their own indicator features.
    """

    family: str
    label: str
    categories: Sequence[str]
    numbers: Sequence[str] = ()
    weight: str | None = None

    def fit(self, training_df: DataFrame, model_dir: str) -> None:
        """Fit the model and save it to `model_dir`, which must not exist yet.

        Rows with identical features are first aggregated into one weighted row, which leaves the fit unchanged.
        Every level gets a coefficient; raises `ValueError` if the feature count exceeds the solver's limit.
        """
        weight = F.col(self.weight) if self.weight else F.lit(1.0)
        label = F.col(self.label).cast("double")
        weighted_df = (
            self._encode(training_df)
            .groupBy("_levels", *self._number_columns)
            .agg(
                (F.sum(label * weight) / F.sum(weight)).alias("_label"),
                F.sum(weight).alias("_weight"),
            )
        )
        # A neutral dummy row with negligible weight keeps the fit defined on empty or degenerate training data.
        dummy_row = [
            F.array().cast("array<string>"),
            *[F.lit(0.0)] * len(self.numbers),
            F.lit(0.5),
            F.lit(1e-6),
        ]
        weighted_df = materialize(
            weighted_df.union(training_df.sparkSession.range(1).select(*dummy_row))
        )
        total_weight = weighted_df.agg(F.sum("_weight")).first()[0]
        vectorizer = CountVectorizer(
            inputCol="_levels",
            outputCol="_indicators",
            vocabSize=MAX_SOLVER_FEATURES + 1,
        ).fit(weighted_df)
        if len(vectorizer.vocabulary) + len(self.numbers) > MAX_SOLVER_FEATURES:
            raise ValueError(
                f"{self.categories} need over {MAX_SOLVER_FEATURES} coefficients; group their levels."
            )
        stages = [
            vectorizer,
            VectorAssembler(
                inputCols=["_indicators", *self._number_columns], outputCol="_features"
            ),
            GeneralizedLinearRegression(
                family=self.family,
                link="logit" if self.family == "binomial" else "log",
                featuresCol="_features",
                labelCol="_label",
                weightCol="_weight",
                predictionCol="_estimate",
                regParam=max(RIDGE_PRIOR_ROWS / (total_weight + 1), 1e-8),
                maxIter=50,
                tol=1e-4,
            ),
        ]
        Pipeline(stages=stages).fit(weighted_df).save(model_dir)

    def score(self, df: DataFrame, model_dir: str, output_col: str) -> DataFrame:
        """Add the saved model's prediction as `output_col`, clipped to above 0 and, for probabilities, below 1."""
        prediction = F.greatest("_estimate", F.lit(_MIN_ESTIMATE))
        if self.family == "binomial":
            prediction = F.least(prediction, F.lit(1 - _MIN_ESTIMATE))
        return (
            PipelineModel.load(model_dir)
            .transform(self._encode(df))
            .select(*df.columns, prediction.alias(output_col))
        )

    def fit_and_score(
        self, df: DataFrame, model_dir: str, output_col: str
    ) -> DataFrame:
        """Fit on the rows where `is_training` is true, then score all rows."""
        df = materialize(df)
        self.fit(df.filter("is_training"), model_dir)
        return self.score(df, model_dir, output_col)

    @property
    def _number_columns(self) -> list[str]:
        return [f"_{name}" for name in self.numbers]

    def _encode(self, df: DataFrame) -> DataFrame:
        levels = [F.concat_ws("=", F.lit(name), name) for name in self.categories]
        levels += [
            F.when(is_finite(name), None).otherwise(name) for name in self.numbers
        ]
        imputed_values = [
            F.when(is_finite(name), F.col(name)).otherwise(0.0) for name in self.numbers
        ]
        encoded_df = df.withColumn("_levels", F.array_compact(F.array(*levels)))
        return encoded_df.withColumns(dict(zip(self._number_columns, imputed_values)))
