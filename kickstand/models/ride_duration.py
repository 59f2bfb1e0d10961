"""Ride duration model: predicts at ride start how long a ride will last.

Log duration is modelled as the city median plus a time-of-week effect and a rider effect. Because
there is one effect per rider, the model is stored in tables and scored with joins, so it never has
to fit on a single machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.analytics.rides import pair_rides
from kickstand.functions.times import SECOND_US, time_of_week
from kickstand.operators.joins import lookup_join
from kickstand.storage.table import Table
from kickstand.storage.warehouse import Snapshot, Warehouse

EFFECT_TABLES = {
    factor: Table(
        f"ride_duration_by_{factor}", f"{factor} string, {factor}_effect double"
    )
    for factor in ("business_zoned", "time_of_week", "user_key")
}
_INTERCEPT_PROPERTY = "ride_duration.log_seconds"
# Fallback prediction when the training set is empty.
_DEFAULT_SECONDS = 600
# Clip log residuals here (a factor of e) so outliers such as forgotten scooters cannot skew a mean.
_MAX_RESIDUAL = 1.0


def build_ride_features(events: DataFrame) -> DataFrame:
    """Return rides of positive duration with ``actual_seconds`` and features as of ride start."""
    return (
        pair_rides(events)
        .where(F.col("duration_us") > 0)
        .withColumn("actual_seconds", F.col("duration_us") / SECOND_US)
        .withColumn("time_of_week", time_of_week("started_at"))
    )


def train(warehouse: Warehouse, rides: DataFrame) -> None:
    """Fit the model on ride features and overwrite the stored model."""
    median = F.percentile_approx(F.log("actual_seconds"), 0.5)
    intercept = rides.agg(F.coalesce(median, F.log(F.lit(_DEFAULT_SECONDS)))).first()[0]
    with warehouse.transaction() as tx:
        tx.marks[_INTERCEPT_PROPERTY] = intercept
        zone, *other_factors = EFFECT_TABLES
        weight = F.count("*") / (F.count("*") + 2)
        effects = rides.groupBy(zone).agg(
            ((median - intercept) * weight).alias(f"{zone}_effect")
        )
        tx.overwrite(EFFECT_TABLES[zone], effects)
        for index, factor in enumerate(other_factors):
            predictions = _with_log_prediction(
                tx, rides, (zone, *other_factors[:index])
            )
            tx.overwrite(
                EFFECT_TABLES[factor], _estimate_shrunken_effects(predictions, factor)
            )


def score(warehouse: Warehouse, rides: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` and the city-only prediction ``baseline_seconds``."""
    snapshot = warehouse.snapshot()
    baseline = snapshot.marks[_INTERCEPT_PROPERTY] + F.coalesce(
        "business_zoned_effect", F.lit(0.0)
    )
    return _with_log_prediction(snapshot, rides, tuple(EFFECT_TABLES)).select(
        *rides.columns,
        F.exp("log_prediction").alias("predicted_seconds"),
        F.exp(baseline).alias("baseline_seconds"),
    )


def evaluate_log_mae(scored: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error in log seconds of the model and the baseline."""

    def log_mae(column: str) -> Column:
        return F.avg(F.abs(F.log(column) - F.log("actual_seconds")))

    return scored.agg(
        F.count("*").alias("cases"),
        log_mae("predicted_seconds").alias("loss"),
        log_mae("baseline_seconds").alias("baseline_loss"),
    )


def _with_log_prediction(
    model: Snapshot, rides: DataFrame, factors: tuple[str, ...]
) -> DataFrame:
    """Add ``log_prediction``: the intercept plus factor effects. Null or unseen levels add zero."""
    prediction = F.lit(model.marks[_INTERCEPT_PROPERTY])
    for factor in factors:
        effects = model.read(EFFECT_TABLES[factor]).where(F.col(factor).isNotNull())
        rides = lookup_join(rides, effects, (factor,), "left")
        prediction += F.coalesce(f"{factor}_effect", F.lit(0.0))
    return rides.withColumn("log_prediction", prediction)


def _estimate_shrunken_effects(rides: DataFrame, factor: str) -> DataFrame:
    """Estimate each factor level's effect as its mean residual, shrunk towards zero.

    Shrinkage is estimated from the data (empirical Bayes) by comparing between-group and
    within-group variance, so a factor with no explanatory power ends up with no effect.
    """
    residual = F.log("actual_seconds") - F.col("log_prediction")
    clipped = F.greatest(F.least(residual, F.lit(_MAX_RESIDUAL)), F.lit(-_MAX_RESIDUAL))
    group_stats = rides.groupBy(factor).agg(
        F.count("*").alias("n"),
        F.avg(clipped).alias("mean"),
        F.var_pop(clipped).alias("variance"),
    )
    within_sql = "try_divide(sum(n * variance), sum(n - 1))"
    between_sql = f"(sum(n * mean * mean) - count(*) * {within_sql}) / sum(n)"
    within, between = group_stats.selectExpr(within_sql, between_sql).first()
    weight = (
        F.col("n") / (F.col("n") + within / between)
        if between and between > 0
        else F.lit(0.0)
    )
    return group_stats.select(
        factor, (F.col("mean") * weight).alias(f"{factor}_effect")
    )
