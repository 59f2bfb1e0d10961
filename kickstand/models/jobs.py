"""Training and batch scoring jobs for models stored in a warehouse.

Supervised training jobs fit on data before a cutoff and return predictions for the holdout period
after it. They also append the model's loss and a simple baseline's loss to ``MODEL_QUALITY``.
"""

import logging
import uuid
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.times import time_literal
from kickstand.models import propensity, ride_duration, segments
from kickstand.runtime import materialize
from kickstand.schema import SEQUENCE_KEYS
from kickstand.storage.table import Table
from kickstand.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

BOOKING_MODEL = "booking_propensity"
RIDE_MODEL = "ride_duration"
SEGMENT_MODEL = "user_segments"

MODEL_QUALITY = Table(
    "model_quality",
    "model string, cutoff timestamp_ntz, cases bigint, loss double, baseline_loss double",
)

_SESSION_SCORE_COLUMNS = (*SEQUENCE_KEYS, "session_start", "booked", "probability")
_RIDE_SCORE_COLUMNS = (
    *SEQUENCE_KEYS,
    "started_at",
    "actual_seconds",
    "predicted_seconds",
)


def train_booking_model(
    warehouse: Warehouse, events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train the booking propensity model and return its predictions for the holdout sessions."""
    sessions = materialize(propensity.build_session_features(events), "sessions")
    model = propensity.BookingModel.train(sessions, cutoff)
    _save_model(warehouse, BOOKING_MODEL, model)
    scored = model.score(sessions.where(F.col("session_start") >= time_literal(cutoff)))
    _report_quality(
        warehouse, BOOKING_MODEL, cutoff, propensity.evaluate_log_loss(scored)
    )
    return scored.select(*_SESSION_SCORE_COLUMNS)


def score_sessions(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Return each session's outcome so far and its booking probability at session start."""
    model = propensity.BookingModel.load(_current_model_path(warehouse, BOOKING_MODEL))
    return model.score(propensity.build_session_features(events)).select(
        *_SESSION_SCORE_COLUMNS
    )


def train_ride_model(
    warehouse: Warehouse, events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train the ride duration model and return its predictions for the holdout rides."""
    rides = materialize(ride_duration.build_ride_features(events), "rides")
    ride_duration.train(warehouse, rides.where(F.col("done_at") < time_literal(cutoff)))
    holdout = rides.where(F.col("started_at") >= time_literal(cutoff))
    scored = ride_duration.score(warehouse, holdout)
    _report_quality(
        warehouse, RIDE_MODEL, cutoff, ride_duration.evaluate_log_mae(scored)
    )
    return scored.select(*_RIDE_SCORE_COLUMNS)


def score_rides(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Return each ride's actual duration and the duration predicted at ride start."""
    scored = ride_duration.score(warehouse, ride_duration.build_ride_features(events))
    return scored.select(*_RIDE_SCORE_COLUMNS)


def train_segment_model(
    warehouse: Warehouse, events: DataFrame, cutoff: datetime | None = None
) -> DataFrame:
    """Cluster users into five segments and return their assignments. There is no holdout set."""
    if cutoff:
        events = events.where(F.col("created_at") < time_literal(cutoff))
    users = materialize(segments.build_user_features(events), "users")
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))
    model = segments.fit_segments(users)
    _save_model(warehouse, SEGMENT_MODEL, model)
    return segments.assign_segments(model, users)


def score_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Return each user's features and nearest segment, including users unseen in training."""
    model = PipelineModel.load(_current_model_path(warehouse, SEGMENT_MODEL))
    return segments.assign_segments(model, segments.build_user_features(events))


def _save_model(
    warehouse: Warehouse, name: str, model: PipelineModel | propensity.BookingModel
) -> None:
    """Save a model to a new directory, making it the current version only once it is written."""
    model_dir = f"_models/{name}-{uuid.uuid4().hex}"
    model.save(f"{warehouse.root}/{model_dir}")
    with warehouse.transaction() as tx:
        tx.marks[name] = model_dir


def _current_model_path(warehouse: Warehouse, name: str) -> str:
    properties = warehouse.snapshot().marks
    if name not in properties:
        raise LookupError(f"{name} has not been trained in {warehouse.root}")
    return f"{warehouse.root}/{properties[name]}"


def _report_quality(
    warehouse: Warehouse, name: str, cutoff: datetime, metrics: DataFrame
) -> None:
    metrics = metrics.withColumns(
        {"model": F.lit(name), "cutoff": time_literal(cutoff)}
    )
    with warehouse.transaction() as tx:
        row = tx.append_and_read(MODEL_QUALITY, metrics).first()
    message = "%s: loss %s on %d held-out cases, where the baseline has %s"
    logger.info(message, name, row.loss, row.cases, row.baseline_loss)
