"""Gaussian mixture model of inter-event gaps: between taps, during rides and between visits."""

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.analytics.sequences import build_event_timeline
from kickstand.functions.times import SECOND_US, micros_between
from kickstand.operators.timeline import max_before
from kickstand.rules import DEFAULT_RULES, SessionRules
from kickstand.runtime import create_small_df

MIXTURE_SCHEMA = "component int, weight double, mean_log double, sd_log double, split_share double, gaps bigint"
MIN_DISTINCT_GAPS = 100
MIN_SD = 0.05

# At this resolution, about 8,000 bins cover gaps from a microsecond to ten thousand years.
_BINS_PER_LOG_UNIT = 200
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 5_000


def compute_log_gaps(events: DataFrame) -> DataFrame:
    """Return ``log_seconds``, the natural log of each positive gap between a sequence's events."""
    timeline = build_event_timeline(events).measure(
        previous_at=max_before(F.col("created_at"))
    )
    return (
        timeline.rows.select(
            micros_between("previous_at", "created_at").alias("pause_us")
        )
        .where(F.col("pause_us") > 0)
        .select(F.log(F.col("pause_us") / SECOND_US).alias("log_seconds"))
    )


def fit_pause_mixture(
    events: DataFrame, components: int = 3, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Fit a Gaussian mixture to the log gaps. Return no rows if there are too few distinct gaps.

    ``split_share`` is the fraction of a component's gaps that end a session. A single pass over the
    events aggregates the gaps into narrow bins, and expectation-maximization (EM) runs on the bin
    moments. Fitting the raw gaps would take one pass for each of hundreds of iterations.
    """
    log_gaps = compute_log_gaps(events)
    bins = (
        log_gaps.groupBy(
            F.floor(F.col("log_seconds") * _BINS_PER_LOG_UNIT).alias("bin")
        )
        .agg(F.count("*"), F.avg("log_seconds"), F.var_pop("log_seconds"))
        .collect()
    )
    min_gaps = MIN_DISTINCT_GAPS
    if len(bins) < min_gaps and log_gaps.distinct().limit(min_gaps).count() < min_gaps:
        return create_small_df(events.sparkSession, [], MIXTURE_SCHEMA)

    _, counts, means, variances = np.array(sorted(bins), dtype=float).T
    params = _fit_mixture(counts, means, variances, components)
    log_session_gap = math.log(rules.gap_us / SECOND_US)
    rows = [
        (
            index,
            weight,
            mean,
            sd,
            1 - NormalDist(mean, sd).cdf(log_session_gap),
            int(counts.sum()),
        )
        for index, (mean, sd, weight) in enumerate(sorted(params.T.tolist()), start=1)
    ]
    return create_small_df(events.sparkSession, rows, MIXTURE_SCHEMA)


def _fit_mixture(
    counts: np.ndarray, means: np.ndarray, variances: np.ndarray, components: int
) -> np.ndarray:
    """Estimate component means, standard deviations and weights by EM, initialized by quantile."""

    def m_step(soft_counts: np.ndarray) -> np.ndarray:
        size = soft_counts.sum(axis=1)
        mean = soft_counts @ means / size
        variance = (soft_counts * (variances + (means - mean[:, None]) ** 2)).sum(
            axis=1
        ) / size
        return np.array(
            [mean, np.maximum(np.sqrt(variance), MIN_SD), size / counts.sum()]
        )

    def e_step(params: np.ndarray) -> np.ndarray:
        mean, sd, weight = params[:, :, None]
        log_density = np.log(weight / sd) - (variances + (means - mean) ** 2) / (
            2 * sd**2
        )
        density = np.exp(log_density - log_density.max(axis=0))
        return counts * density / density.sum(axis=0)

    cum_counts = counts.cumsum()
    bounds = np.linspace(0, cum_counts[-1], components + 1)[:, None]
    overlap = np.minimum(cum_counts, bounds[1:]) - np.maximum(
        cum_counts - counts, bounds[:-1]
    )
    params = m_step(np.maximum(overlap, 0))
    for _ in range(_MAX_ITERATIONS):
        prev_params, params = params, m_step(e_step(params))
        if np.abs(params - prev_params).max() < _TOLERANCE:
            break
    return params
