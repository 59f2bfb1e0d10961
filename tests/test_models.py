"""Tests that evaluate models against simple baselines on holdout data and on synthetic patterns."""

import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from kickstand.analytics import duckdb_sql
from kickstand.functions.times import time_literal
from kickstand.models import anomalies, pauses, propensity, queries, segments
from kickstand.models.queries import HOLDOUT_START
from kickstand.rules import RIDE_DONE, RIDE_STARTED
from kickstand.runtime import create_small_df
from kickstand.schema import SEQUENCE_SCHEMA
from kickstand.sources.inputs import read_events
from tests.helpers import DAY, time_at, as_multiset, make_event, make_events_df, run_sql


def test_booking_propensity_beats_per_sequence_rate_baseline(spark, medium_dir):
    statement = f"""WITH {duckdb_sql.SESSIONS}
        SELECT user_key, device_key, session_start, booked,
            (count(*) FILTER (booked) OVER (PARTITION BY seq ORDER BY sess_count) - booked::INT + 1)
                / (sess_count + 3)
        FROM s"""
    baseline = [
        row for row in run_sql(medium_dir, statement)[1] if row[2] >= HOLDOUT_START
    ]
    predictions = queries.booking_propensity(spark, medium_dir).collect()

    def log_loss(rows):
        return statistics.mean(
            -math.log(p if booked else 1 - p) for *_, booked, p in rows
        )

    assert as_multiset(row[:4] for row in predictions) == as_multiset(
        row[:4] for row in baseline
    )
    assert log_loss(predictions) < 0.95 * log_loss(baseline)


def test_saved_booking_model_has_no_leakage_past_session_start(
    spark, small_dir, tmp_path
):
    events_df = read_events(spark, small_dir)
    features_df = propensity.build_session_features(events_df)
    model = propensity.BookingModel.train(features_df, HOLDOUT_START)
    model.save(str(tmp_path / "model"))
    booked_after_start_df = model.score(features_df).where("booked_at > session_start")
    session = booked_after_start_df.orderBy(F.desc("session_start")).first()

    start = time_literal(session.session_start)
    point_in_time_df = propensity.build_session_features(
        events_df.where(F.col("created_at") <= start)
    )
    rescored_df = propensity.BookingModel.load(str(tmp_path / "model")).score(
        point_in_time_df
    )
    (rescored_session,) = rescored_df.where(F.col("session_start") == start).collect()
    assert (session.booked, rescored_session.booked) == (True, False)
    assert rescored_session.probability == pytest.approx(session.probability)


def test_booking_model_falls_back_to_baseline_without_training_data(spark):
    features_df = propensity.build_session_features(
        make_events_df(spark, [make_event(0, RIDE_DONE), make_event(DAY)])
    )
    scored_df = propensity.BookingModel.train(features_df, time_at(0)).score(
        features_df
    )
    probabilities = sorted(row.probability for row in scored_df.collect())
    assert probabilities == pytest.approx([1 / 3, 1 / 2], abs=1e-3)


def test_ride_duration_model_beats_city_median_baseline(spark, medium_dir):
    statement = f"""WITH {duckdb_sql.RIDES}
        SELECT user_key, device_key, started_at, duration_us / 1e6, business_zoned, done_at
        FROM rides WHERE duration_us > 0"""
    rides = run_sql(medium_dir, statement)[1]
    train_durations = defaultdict(list)
    for *_, seconds, zone, done_at in rides:
        if done_at < HOLDOUT_START:
            for group in {zone, None}:
                train_durations[group].append(seconds)
    baseline = [
        (
            *ride[:4],
            statistics.median(train_durations.get(ride[4], train_durations[None])),
        )
        for ride in rides
        if ride[2] >= HOLDOUT_START
    ]
    predictions = queries.ride_duration_model(spark, medium_dir).collect()

    def mean_abs_log_error(rows):
        return statistics.mean(
            abs(math.log(predicted / actual)) for *_, actual, predicted in rows
        )

    assert as_multiset(row[:4] for row in predictions) == as_multiset(
        row[:4] for row in baseline
    )
    assert mean_abs_log_error(predictions) < mean_abs_log_error(baseline)


def test_segments_are_compact_and_converged(spark, medium_dir):
    rows = queries.user_segments(spark, medium_dir).collect()
    statement = """
        SELECT lower(anonymous_id), ln(count(*)),
            count(*) FILTER (event_name = 'Ride Started - Successful') / count(*),
            avg((isodow(created_at) > 5)::INT), avg((hour(created_at) NOT BETWEEN 5 AND 19)::INT)
        FROM mobile_events WHERE anonymous_id IS NOT NULL GROUP BY 1"""
    assert as_multiset(row[:5] for row in rows) == as_multiset(
        run_sql(medium_dir, statement)[1]
    )

    features = np.array([row[1:5] for row in rows])
    labels = np.array([row.segment for row in rows])
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([scaled[labels == label].mean(axis=0) for label in range(5)])
    distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((scaled - centroids[labels]) ** 2).sum() <= 0.55 * (scaled**2).sum()


def test_saved_segment_model_assigns_unseen_users(spark, tmp_path):
    def make_features_df(active_user, light_user):
        rows = [make_event(i, user=active_user) for i in range(50)] + [
            make_event(0, user=light_user)
        ]
        return segments.build_user_features(make_events_df(spark, rows))

    segments.fit_segments(make_features_df("a", "b")).save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    assigned_df = segments.assign_segments(
        model, make_features_df("a", "b").union(make_features_df("c", "d"))
    )
    segment_by_user = dict(assigned_df.select("user_key", "segment").collect())
    assert (
        segment_by_user["a"]
        == segment_by_user["c"]
        != segment_by_user["b"]
        == segment_by_user["d"]
    )


def test_pause_mixture_is_em_fixed_point_on_exact_pauses(spark, small_dir):
    statement = f"WITH {duckdb_sql.NUMBERED_EVENTS} SELECT ln(pause / 1e6) FROM e WHERE pause > 0"
    log_pauses = np.sort([row[0] for row in run_sql(small_dir, statement)[1]])
    components = (
        queries.learned_session_gap(spark, small_dir).orderBy("component").collect()
    )
    _, weight, mean, sd, split_share, gap_counts = np.array(components).T

    def compute_densities(weight, mean, sd):
        return weight / sd * np.exp(-(((log_pauses[:, None] - mean) / sd) ** 2) / 2)

    fitted = compute_densities(weight, mean, sd)
    posteriors = fitted / fitted.sum(axis=1, keepdims=True)
    next_mean = log_pauses @ posteriors / posteriors.sum(axis=0)
    next_sd = np.sqrt(
        np.average((log_pauses[:, None] - next_mean) ** 2, axis=0, weights=posteriors)
    )
    assert np.allclose(
        [posteriors.mean(axis=0), next_mean, next_sd], [weight, mean, sd], atol=1e-3
    )

    tertile_params = np.array(
        [(1 / 3, part.mean(), part.std()) for part in np.array_split(log_pauses, 3)]
    )
    assert (
        np.log(fitted.sum(axis=1)).sum()
        >= np.log(compute_densities(*tertile_params.T).sum(axis=1)).sum()
    )
    assert list(mean) == sorted(mean) and set(gap_counts) == {len(log_pauses)}
    assert split_share[0] < 0.01 and split_share[2] > 0.9


def test_pause_mixture_is_empty_with_too_few_distinct_pauses(spark):
    events_df = make_events_df(spark, [make_event(i * 10) for i in range(500)])
    assert pauses.fit_pause_mixture(events_df).collect() == []


def test_flags_injected_bots_with_few_false_positives(spark, medium_dir):
    # Synthetic bots, each exhibiting one type of anomaly.
    rng = random.Random(0)

    def jittered_offset(i):
        return i * 30 + rng.uniform(0, 300)

    bots = {
        "regularity": [make_event(i * 10, f"Tap {i % 3}") for i in range(60)],
        "city_hopping": [
            make_event(jittered_offset(i), f"Tap {i}", zone=f"Z{i}") for i in range(40)
        ],
        "unpaired_rides": [
            make_event(i * DAY / 2, [RIDE_STARTED, "Tap"][i % 2]) for i in range(100)
        ],
    }
    bot_events = [
        row._replace(anonymous_id=reason)
        for reason, rows in bots.items()
        for row in rows
    ]
    events_df = read_events(spark, medium_dir).union(make_events_df(spark, bot_events))
    scored = anomalies.score_sequences(events_df).collect()
    flagged = {row.user_key: row.reason for row in scored if row.is_anomalous}
    assert {reason: flagged.get(reason) for reason in bots} == {
        reason: reason for reason in bots
    }
    assert len(flagged) - len(bots) <= 0.01 * len(scored)


def test_rider_metrics_exclude_anomalous_sequences(spark):
    rows = [
        make_event(0, RIDE_DONE),
        make_event(1),
        make_event(5000),
        make_event(0, user="v"),
    ]
    rows += [make_event(offset, RIDE_DONE, user=None) for offset in (0, 0, 1, DAY)]
    flags = [("u", "d", False), (None, "d", True)]
    scores_df = create_small_df(
        spark, flags, f"{SEQUENCE_SCHEMA}, is_anomalous boolean"
    )
    assert as_multiset(
        anomalies.measure_impact(make_events_df(spark, rows), scores_df)
    ) == as_multiset(
        [
            (time_at(0).date(), 4, 3, 7, 4, 2 / 4, 1 / 3),
            (time_at(DAY).date(), 1, 0, 1, 0, 1.0, None),
        ]
    )
