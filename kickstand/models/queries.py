"""Queries that train and apply each model on a data directory, using a scratch warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kickstand.models import anomalies, jobs, pauses
from kickstand.sources.inputs import read_events
from kickstand.storage.scratch import scratch_warehouse

# Models are trained on data before this timestamp and evaluated on the rest.
HOLDOUT_START = datetime(2024, 5, 13)


def booking_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Return each holdout session's outcome and its booking probability at session start."""
    return jobs.train_booking_model(
        scratch_warehouse(spark), read_events(spark, data_dir), cutoff
    )


def ride_duration_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Return the actual and predicted duration of each holdout ride."""
    return jobs.train_ride_model(
        scratch_warehouse(spark), read_events(spark, data_dir), cutoff
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's features and their assignment to one of five segments."""
    return jobs.train_segment_model(
        scratch_warehouse(spark), read_events(spark, data_dir)
    )


def learned_session_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three mixture components to the event gaps and report how often each ends a session."""
    return pauses.fit_pause_mixture(read_events(spark, data_dir))


def anomalous_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score for each user-device pair."""
    return anomalies.score_sequences(read_events(spark, data_dir))


def anomaly_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily session metrics with and without anomalous sequences."""
    events = read_events(spark, data_dir)
    return anomalies.measure_impact(events, anomalies.score_sequences(events))
