"""Driving style segmentation: k-means clustering on four driving features per policy."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorbook.functions.common import is_finite
from motorbook.functions.rules import is_speeding
from motorbook.layers.bronze import filter_valid_readings
from motorbook.session import cached, parallel_map, materialize

# The first and last UTC hour of the night, both inclusive.
NIGHT_HOURS = (22, 4)
STYLE_FEATURES = ("avg_speed", "speeding_share", "braking_share", "night_share")


def driving_style_features(readings_df: DataFrame) -> DataFrame:
    """Compute `STYLE_FEATURES` per policy from readings with a timestamp and a valid speed."""
    hour = F.hour("timestamp")
    is_night = (hour >= NIGHT_HOURS[0]) | (hour <= NIGHT_HOURS[1])
    shares = [
        F.count_if(event) / F.count("*")
        for event in (is_speeding(), F.col("hard_braking_event"), is_night)
    ]
    valid_df = filter_valid_readings(readings_df).filter(
        is_finite("speed") & (F.col("speed") >= 0)
    )
    return valid_df.groupBy("policy_id").agg(
        *[
            expr.alias(name)
            for name, expr in zip(STYLE_FEATURES, [F.avg("speed"), *shares])
        ]
    )


def segment(
    features_df: DataFrame, model_dir: str, num_segments: int = 4, num_restarts: int = 4
) -> DataFrame:
    """Assign each policy a `segment`, and save the scaler and k-means model to `model_dir`.

    K-means can converge to a poor local optimum, so it runs with several seeds and the lowest-cost model is kept.
    """
    features_df = materialize(features_df)
    if features_df.isEmpty():
        return features_df.withColumn("segment", F.lit(0))
    assembler = VectorAssembler(inputCols=list(STYLE_FEATURES), outputCol="_raw")
    scaler = StandardScaler(withMean=True, inputCol="_raw", outputCol="features")
    scaling_model = Pipeline(stages=[assembler, scaler]).fit(features_df)
    with cached(scaling_model.transform(features_df).select("features")) as scaled_df:

        def fit_kmeans(seed: int) -> KMeansModel:
            return KMeans(
                k=num_segments,
                seed=seed,
                maxIter=100,
                tol=1e-3,
                predictionCol="segment",
            ).fit(scaled_df)

        models = parallel_map(features_df.sparkSession, fit_kmeans, range(num_restarts))
    PipelineModel(
        [
            *scaling_model.stages,
            min(models, key=lambda model: model.summary.trainingCost),
        ]
    ).save(model_dir)
    return (
        PipelineModel.load(model_dir)
        .transform(features_df)
        .select(*features_df.columns, "segment")
    )
