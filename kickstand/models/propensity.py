"""Booking propensity model: predicts at session start whether a session will lead to a booking."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.analytics.sequences import event_sessions, first_row, named
from kickstand.functions.times import (
    HOUR_US,
    micros_between,
    time_literal,
    time_of_week,
)
from kickstand.operators.spans import agg_max, agg_min
from kickstand.rules import DEFAULT_RULES, RIDE_DONE, RIDE_STARTED, SessionRules
from kickstand.schema import SEQUENCE_KEYS

FEATURES = (
    "habit",
    "settled_habit",
    "begins_booked",
    "resumes_ride",
    "pause",
    "first_event",
    "zone",
    "time_of_week",
)
# The L2 penalty has the weight of this many sessions, so it only affects small training sets.
_PRIOR_SESSIONS = 4.0
# Indicators that almost determine the label are scaled up so that they are regularized less.
_INDICATOR_SCALE = 4.0
_MIN_PROBABILITY = 1e-4


def build_session_features(
    events: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return each session's outcome and its point-in-time features as of its first event.

    ``baseline`` is the sequence's historical booking rate, smoothed towards 1/3.
    """
    event_time = F.col("created_at")
    sessions = event_sessions(
        events,
        rules,
        first=first_row("event_name", "business_zoned"),
        booked_at=agg_min(F.when(rules.marks_booking(), event_time)),
        last_start=agg_max(F.when(named(RIDE_STARTED), event_time)),
        last_done=agg_max(F.when(named(RIDE_DONE), event_time)),
    )
    window = Window.partitionBy(*SEQUENCE_KEYS).orderBy("sess_count")
    past_bookings = F.count_if("booked").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    open_ride = F.expr(
        "last_start IS NOT NULL AND (last_done IS NULL OR last_done < last_start)"
    )
    gap_us = micros_between(F.lag("session_end").over(window), "session_start")
    past_sessions = F.col("sess_count")
    log_odds_ratio = F.expr("ln(2 * baseline / (1 - baseline))")
    return sessions.withColumns(
        {
            "baseline": (past_bookings + 1) / (past_sessions + 3),
            "pause_hours": gap_us / HOUR_US,
            "was_riding": F.lag(open_ride).over(window),
        }
    ).select(
        *SEQUENCE_KEYS,
        "session_start",
        "booked",
        "booked_at",
        "baseline",
        log_odds_ratio.alias("habit"),
        (log_odds_ratio * past_sessions / (past_sessions + 10)).alias("settled_habit"),
        _scaled_indicator(F.col("booked_at") == F.col("session_start")).alias(
            "begins_booked"
        ),
        _scaled_indicator(F.col("was_riding") & (F.col("pause_hours") < 2)).alias(
            "resumes_ride"
        ),
        F.floor(F.log("pause_hours")).cast("string").alias("pause"),
        F.col("first.event_name").alias("first_event"),
        F.col("first.business_zoned").alias("zone"),
        time_of_week("session_start").alias("time_of_week"),
    )


def _scaled_indicator(condition: Column) -> Column:
    return F.when(condition, _INDICATOR_SCALE).otherwise(0.0)


@dataclass(frozen=True)
class BookingModel:
    """Logistic regression model that falls back to the baseline unless trained on both classes."""

    stages: PipelineModel

    @classmethod
    def train(cls, sessions: DataFrame, cutoff: datetime) -> BookingModel:
        """Fit on session features and labels as of the cutoff, to prevent data leakage."""
        train_df = sessions.where(
            F.col("session_start") < time_literal(cutoff)
        ).withColumn(
            "label",
            (F.col("booked_at") < time_literal(cutoff)).eqNullSafe(True).cast("double"),
        )
        n_samples, n_positive = train_df.agg(
            F.count("*"), F.count_if(F.col("label") > 0)
        ).first()
        stages = [
            FeatureHasher(
                inputCols=list(FEATURES), outputCol="features", numFeatures=4096
            )
        ]
        if 0 < n_positive < n_samples:
            stages.append(
                LogisticRegression(
                    probabilityCol="chances",
                    regParam=_PRIOR_SESSIONS / n_samples,
                    standardization=False,
                    maxIter=30,
                    tol=1e-4,
                )
            )
        return cls(Pipeline(stages=stages).fit(train_df))

    @classmethod
    def load(cls, path: str) -> BookingModel:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        self.stages.save(path)

    def score(self, sessions: DataFrame) -> DataFrame:
        """Add a ``probability`` column, strictly between 0 and 1, to the session features."""
        scored = self.stages.transform(sessions)
        has_classifier = "chances" in scored.columns
        probability = (
            vector_to_array("chances")[1] if has_classifier else F.col("baseline")
        )
        bounded = _MIN_PROBABILITY + probability * (1 - 2 * _MIN_PROBABILITY)
        return scored.select(*sessions.columns, bounded.alias("probability"))


def evaluate_log_loss(scored: DataFrame) -> DataFrame:
    """Return one row with the mean log loss of the model and the baseline on scored sessions."""

    def log_loss(column: str) -> Column:
        return F.avg(
            -F.log(F.when(F.col("booked"), F.col(column)).otherwise(1 - F.col(column)))
        )

    return scored.agg(
        F.count("*").alias("cases"),
        log_loss("probability").alias("loss"),
        log_loss("baseline").alias("baseline_loss"),
    )
