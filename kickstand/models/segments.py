"""User segmentation by activity volume, time of use and ride start rate."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.analytics.sequences import named, with_keys
from kickstand.functions.times import is_weekend
from kickstand.rules import RIDE_STARTED

USER_FEATURES = ("log_events", "start_share", "weekend_share", "night_share")


def build_user_features(events: DataFrame) -> DataFrame:
    """Compute usage features for each user. Night is defined as 20:00 to 05:00."""

    def event_share(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    return (
        with_keys(events.where(F.col("anonymous_id").isNotNull()))
        .groupBy("user_key")
        .agg(
            F.log(F.count("*")).alias("log_events"),
            event_share(named(RIDE_STARTED)).alias("start_share"),
            event_share(is_weekend("created_at")).alias("weekend_share"),
            event_share(~F.hour("created_at").between(5, 19)).alias("night_share"),
        )
    )


def fit_segments(users: DataFrame, k: int = 5, seed: int = 0) -> PipelineModel:
    """Fit k-means on standardized user features. The model includes the scaler and centroids."""
    stages = [
        VectorAssembler(inputCols=list(USER_FEATURES), outputCol="habits"),
        StandardScaler(inputCol="habits", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct points than clusters.
        KMeans(
            k=k, predictionCol="segment", seed=seed, maxIter=50, tol=0.01, solver="row"
        ),
    ]
    return Pipeline(stages=stages).fit(users)


def assign_segments(model: PipelineModel, users: DataFrame) -> DataFrame:
    """Add the nearest ``segment`` to each user's features, including users unseen in training."""
    return model.transform(users).select(*users.columns, "segment")
