"""Anomaly detection for user-device pairs, such as bots, test rigs and broken trackers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.analytics.sequences import event_sessions, build_event_timeline, named
from kickstand.functions.times import SECOND_US, date_of, micros_between
from kickstand.operators.joins import join_on
from kickstand.operators.spans import agg_count
from kickstand.operators.timeline import first_in_session, previous_value
from kickstand.rules import DEFAULT_RULES, RIDE_DONE, RIDE_STARTED, SessionRules
from kickstand.runtime import materialize
from kickstand.schema import SEQUENCE_KEYS

# Higher signals are more anomalous. Each maps to a floor on its standard deviation, so that a
# signal that is zero for almost all sequences does not turn tiny nonzero values into outliers.
ANOMALY_SIGNALS = {
    "volume": 0.5,
    "endurance": 0.5,
    "haste": 0.08,
    "repetition": 0.1,
    "regularity": 0.2,
    "city_hopping": 0.04,
    "unpaired_rides": 0.08,
}
# Ratios are smoothed as if each sequence had this many additional normal events.
_SMOOTHING_PSEUDOCOUNT = 20
# Interquartile range (IQR) of the standard normal distribution.
_NORMAL_IQR = 1.349


def build_sequence_features(
    events: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the event count and anomaly signals for each sequence.

    ``volume``          log of events per active day
    ``endurance``       log1p of the longest session's duration, relative to the session gap
    ``haste``           fraction of events within 200 ms of the previous event
    ``repetition``      fraction of events with the same name as the previous event
    ``regularity``      negated standard deviation of in-session log gaps; requires 20 gaps
    ``city_hopping``    fraction of events in a different city from the session's previous event
    ``unpaired_rides``  fraction of ride starts and ends that cannot be paired
    """
    timeline = build_event_timeline(
        events, "business_zoned", rules=rules
    ).with_sessions(
        before=previous_value(F.struct("created_at", "event_name", "business_zoned")),
        session_start=first_in_session(F.col("created_at")),
    )
    gap_us = F.col("pause")
    in_session = gap_us < rules.gap_us
    log_gap = F.when(in_session, F.log(gap_us + SECOND_US // 10))
    is_new_day = ~date_of("created_at").eqNullSafe(date_of("before.created_at"))
    max_session_us = F.max(micros_between("session_start", "created_at"))
    starts = F.count_if(named(RIDE_STARTED))
    ends = F.count_if(named(RIDE_DONE))

    def smoothed_rate(condition: Column) -> Column:
        return F.count_if(condition) / (F.count("*") + _SMOOTHING_PSEUDOCOUNT)

    signals = {
        "volume": F.log(F.count("*") / F.count_if(is_new_day)),
        "endurance": F.log1p(max_session_us / rules.gap_us),
        "haste": smoothed_rate(gap_us < SECOND_US // 5),
        "repetition": smoothed_rate(
            F.col("event_name").eqNullSafe(F.col("before.event_name"))
        ),
        "regularity": F.when(
            F.count(log_gap) >= _SMOOTHING_PSEUDOCOUNT, -F.stddev(log_gap)
        ),
        "city_hopping": smoothed_rate(
            in_session & F.expr("business_zoned != before.business_zoned")
        ),
        "unpaired_rides": F.abs(starts - ends)
        / (starts + ends + _SMOOTHING_PSEUDOCOUNT),
    }
    return (
        timeline.rows.withColumn(
            "pause", micros_between("before.created_at", "created_at")
        )
        .groupBy(*SEQUENCE_KEYS)
        .agg(
            F.count("*").alias("events"),
            *(signals[name].alias(name) for name in ANOMALY_SIGNALS),
        )
    )


def score_sequences(
    events: DataFrame, threshold: float = 6.0, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return each sequence with its ``anomaly_score``, ``reason`` and ``is_anomalous`` flag.

    The score is the largest robust z-score across all signals, floored at zero. It uses the median
    and a standard deviation estimated from the IQR, so the outliers themselves cannot distort it.
    """
    features = materialize(build_sequence_features(events, rules), "sequence-signs")
    quartiles = features.agg(
        *(
            F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name)
            for name in ANOMALY_SIGNALS
        )
    ).first()

    def score_signal(name: str) -> Column:
        q1, median, q3 = quartiles[name] or (0.0, 0.0, 0.0)
        robust_sd = max((q3 - q1) / _NORMAL_IQR, ANOMALY_SIGNALS[name])
        z_score = F.greatest((F.col(name) - median) / robust_sd, F.lit(0.0))
        return F.struct(z_score.alias("score"), F.lit(name).alias("sign"))

    top_signal = F.greatest(*map(score_signal, ANOMALY_SIGNALS))
    return features.withColumn("worst", top_signal).select(
        *SEQUENCE_KEYS,
        "events",
        F.col("worst.score").alias("anomaly_score"),
        (F.col("worst.score") >= threshold).alias("is_anomalous"),
        F.when(F.col("worst.score") > 0, F.col("worst.sign")).alias("reason"),
        *ANOMALY_SIGNALS,
    )


def measure_impact(
    events: DataFrame, scores: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Compute daily session counts, event counts and booking rates with and without anomalies.

    The ``rider_*`` columns exclude sequences flagged in ``scores``. Sessions are attributed to
    their start date.
    """
    flagged = scores.where("is_anomalous").select(*SEQUENCE_KEYS, "is_anomalous")
    sessions = event_sessions(events, rules, events=agg_count())
    is_rider = F.isnull("is_anomalous")
    booked = F.col("booked").cast("int")
    return (
        join_on(sessions, materialize(flagged, "flagged"), SEQUENCE_KEYS, "left")
        .groupBy(date_of("session_start").alias("session_date"))
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(is_rider).alias("rider_sessions"),
            F.sum("events").alias("events"),
            F.sum(F.when(is_rider, F.col("events")).otherwise(0)).alias("rider_events"),
            F.avg(booked).alias("booking_rate"),
            F.avg(F.when(is_rider, booked)).alias("rider_booking_rate"),
        )
    )
