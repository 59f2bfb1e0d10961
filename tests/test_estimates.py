"""Validate sketch estimates and numerical solutions against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from kickstand.analytics import duckdb_sql, queries, sketches
from kickstand.loads import duckdb_sql as loads_sql
from kickstand.loads.queries import approx_delta_screen
from kickstand.rules import APP_OPENED, RIDE_STARTED
from tests.helpers import (
    Event,
    as_multiset,
    make_event,
    make_events_df,
    input_rows,
    run_sql,
)


def test_active_users_are_within_five_percent(spark, medium_dir):
    users, event_counts = defaultdict(set), Counter()
    for row in map(Event._make, input_rows(medium_dir, "mobile_events")):
        group_key = row.business_zoned, row.created_at.date()
        event_counts[group_key] += 1
        if row.anonymous_id is not None:
            users[group_key].add(row.anonymous_id.lower())

    actual = queries.approx_active_users(spark, medium_dir).collect()
    assert {
        (row.business_zoned, row.event_date): row.events for row in actual
    } == event_counts
    for zone, day, _, daily_estimate, weekly_estimate in actual:
        weekly_users = set().union(
            *(users[zone, day - timedelta(days_ago)] for days_ago in range(7))
        )
        assert daily_estimate == pytest.approx(len(users[zone, day]), rel=0.05)
        assert weekly_estimate == pytest.approx(len(weekly_users), rel=0.05)


def test_user_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    events_df = make_events_df(spark, [make_event(0)]).selectExpr(
        "*", "explode(sequence(1, 200000)) AS n"
    )
    sketch_df = sketches.sketch_daily_users(
        events_df.withColumn("anonymous_id", events_df.n.cast("string"))
    )
    assert len(sketch_df.first().users) < 17_000
    estimate = sketches.estimate_active_users(sketch_df).first()
    assert estimate.weekly_users == pytest.approx(2e5, rel=0.03)


def test_interval_quantiles_are_observed_values_within_rank_tolerance(
    spark, medium_dir
):
    durations = defaultdict(list)
    for kind, statement, start_event in (
        ("open_to_start", duckdb_sql.OPEN_TO_START, APP_OPENED),
        ("start_to_done", duckdb_sql.START_TO_DONE, RIDE_STARTED),
    ):
        for _, _, zone, _, previous_event, duration, _ in run_sql(
            medium_dir, statement
        )[1]:
            if previous_event == start_event:
                durations[kind, zone].append(duration)

    actual = queries.approx_interval_quantiles(spark, medium_dir).collect()
    assert {(row.kind, row.zone): row.intervals for row in actual} == {
        group_key: len(values) for group_key, values in durations.items()
    }
    for kind, zone, count, *quantiles in actual:
        sorted_durations = sorted(durations[kind, zone])
        rank_tolerance = 0.01 * count + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in sorted_durations
            assert (
                bisect_left(sorted_durations, value) + 1 - rank_tolerance
                <= probability * count
            )
            assert (
                probability * count
                <= bisect_right(sorted_durations, value) + rank_tolerance
            )


def test_detects_heavy_hitters_when_keys_exceed_sketch_capacity(spark):
    key_counts = {
        (None, None): 30_000,
        ("", 'q"'): 400,
        ("just", None): 181,
        ("under", "d"): 89,
    }
    rows = [
        make_event(0, user=user, device=device)
        for user, device in Counter(key_counts).elements()
    ]
    rows += [make_event(0, user=f"user{i}") for i in range(59_330)]
    events_df = make_events_df(spark, rows).repartition(3)

    actual = {
        tuple(row[:2]): row[2:]
        for row in sketches.estimate_heavy_sequences(events_df).collect()
    }
    del key_counts["under", "d"]
    assert actual == {
        key: (pytest.approx(count, abs=90), 90_000) for key, count in key_counts.items()
    }


def test_delta_screen_has_no_false_negatives_and_few_false_positives(spark, medium_dir):
    statement = f"""WITH {loads_sql.INCOMING}
        SELECT col_hash, count(*), col_hash IN (SELECT col_hash FROM history)
        FROM incoming WHERE valid GROUP BY col_hash"""
    expected = run_sql(medium_dir, statement)[1]
    actual = approx_delta_screen(spark, medium_dir).collect()
    assert as_multiset(row[:2] for row in actual) == as_multiset(
        row[:2] for row in expected
    )
    flagged_hashes, stored_hashes = (
        {row[0] for row in rows if row[2]} for rows in (actual, expected)
    )
    assert stored_hashes <= flagged_hashes
    assert len(flagged_hashes - stored_hashes) <= 0.01 * (
        len(expected) - len(stored_hashes)
    )


def test_booking_probabilities_satisfy_markov_chain_equations(spark, data_dir):
    transitions = defaultdict(list)
    for (names,) in run_sql(
        data_dir, f"WITH {duckdb_sql.SESSIONS} SELECT names FROM s"
    )[1]:
        path = (
            names[: names.index(RIDE_STARTED) + 1] if RIDE_STARTED in names else names
        )
        for name, next_name in zip(path, [*path[1:], None]):
            transitions[name].append(next_name)

    actual = queries.booking_probability_by_event(spark, data_dir).collect()
    visits = {name: len(next_names) for name, next_names in transitions.items()}
    assert {row.event_name: row.visits for row in actual} == visits
    probabilities = {None: 0.0, **{row.event_name: row.probability for row in actual}}
    for name, next_names in transitions.items():
        expected = (
            1
            if name == RIDE_STARTED
            else sum(map(probabilities.get, next_names)) / len(next_names)
        )
        assert probabilities[name] == pytest.approx(expected, abs=1e-12)
