"""Test analyses on small synthetic datasets against hand-calculated results.

Event times are offsets in seconds from 10:00 on Monday, 1 April 2024.
"""

from datetime import date

import pytest

from kickstand.analytics import bookings, identity, paths, rides, sessions, users
from kickstand.analytics.queries import SHOP_RULES
from kickstand.quality import deliveries, stored_events
from kickstand.quality.queries import TEXT_FEEDS
from kickstand.rules import APP_OPENED as OPENED
from kickstand.rules import MAP_VIEWED as MAP
from kickstand.rules import NO_VEHICLE_NEARBY as NONE_NEARBY
from kickstand.rules import RATING_SCREEN as RATING
from kickstand.rules import RIDE_DONE as DONE
from kickstand.rules import RIDE_START_FAILED as FAILED
from kickstand.rules import RIDE_STARTED as STARTED
from kickstand.runtime import create_small_df
from kickstand.sources.inputs import BATCHES_SCHEMA, INPUT_SCHEMAS, RESPONSES_SCHEMA
from tests.helpers import (
    DAY,
    time_at,
    as_multiset,
    make_event,
    make_events_df,
    make_records_df,
)

MIDNIGHT_OFFSET_SECONDS = 14 * 3600
MONDAY, TUESDAY, SUNDAY, NEXT_MONDAY = (date(2024, 4, day) for day in (1, 2, 7, 8))
MICROS_PER_SECOND = 1_000_000
NULL_IDENTIFIERS = {"user": None, "device": None}


@pytest.fixture
def check(spark):
    def assert_output_matches(transform, events, expected):
        assert as_multiset(transform(make_events_df(spark, events))) == as_multiset(
            expected
        )

    return assert_output_matches


def test_marker_blocks(check):
    events = [
        make_event(0),
        make_event(5, STARTED),
        make_event(5, OPENED),
        make_event(9, None),
        make_event(DAY, DONE),
    ]
    expected = [
        (time_at(0), MAP, None, MAP, time_at(0), None, MAP, time_at(0)),
        (time_at(5), OPENED, 1, OPENED, time_at(5), None, MAP, time_at(0)),
        (time_at(5), STARTED, 2, STARTED, time_at(5), 1, STARTED, time_at(5)),
        (time_at(9), None, 2, STARTED, time_at(5), 1, STARTED, time_at(5)),
        (time_at(DAY), DONE, 2, STARTED, time_at(5), 2, DONE, time_at(DAY)),
    ]
    check(sessions.label_marker_blocks, events, [("u", "d", *row) for row in expected])


def test_unbooked_sessions(check):
    events = [make_event(0, FAILED), make_event(899.4), make_event(1798.9, user="U")]
    events += [
        make_event(1798.9, None, zone=None),
        *[make_event(0, **NULL_IDENTIFIERS)] * 2,
    ]
    expected = [
        ("u", "d", 1, time_at(1798.9), time_at(1798.9), 2, None, None),
        (None, None, 0, time_at(0), time_at(0), 2, MAP, "Arvelin"),
    ]
    check(sessions.find_unbooked_sessions, events, expected)


def test_session_gap_sweep(check):
    events = [
        make_event(0, DONE),
        make_event(299.5),
        make_event(1199),
        make_event(3199, RATING),
    ]
    expected = [
        (5, 4, 2, 4, 0.0),
        (10, 3, 2, 2, 299.5 / 3),
        (15, 3, 2, 2, 299.5 / 3),
        (30, 2, 2, 1, 1199 / 2),
        (60, 1, 1, 0, 3199.0),
        (360, 1, 1, 0, 3199.0),
    ]
    check(sessions.compare_session_gaps, events, expected)


def test_sessions_with_custom_rules(spark):
    clicks = [
        (time_at(0), 1, "view"),
        (time_at(21_599.4), 1, "repurchased"),
        (time_at(43_198.9), 1, "Purchase"),
    ]
    clicks += [
        (None, 1, "purchase"),
        (time_at(0), None, None),
        (time_at(0), None, None),
    ]
    clicks_df = create_small_df(spark, clicks, INPUT_SCHEMAS["events"])
    actual_df = sessions.summarize_log(
        clicks_df, ("user_id",), "ts", "event_type", SHOP_RULES
    ).drop("rides")
    assert as_multiset(actual_df) == as_multiset(
        [
            (1, 0, time_at(0), time_at(21_599.4), 2, "Y"),
            (1, 1, time_at(43_198.9), time_at(43_198.9), 1, "N"),
            (None, 0, time_at(0), time_at(0), 2, "N"),
        ]
    )


def test_session_length_percentiles(check):
    events = [
        make_event(offset, user=str(duration))
        for duration in range(1, 11)
        for offset in (0, duration)
    ]
    next_week_start = 6 * DAY + MIDNIGHT_OFFSET_SECONDS
    events += [make_event(next_week_start - 1, DONE), make_event(next_week_start + 1)]
    events += [make_event(next_week_start, **NULL_IDENTIFIERS)]
    expected = [
        (
            MONDAY,
            "N",
            10,
            5 * MICROS_PER_SECOND,
            9 * MICROS_PER_SECOND,
            10 * MICROS_PER_SECOND,
        ),
        (
            MONDAY,
            "Y",
            1,
            2 * MICROS_PER_SECOND,
            2 * MICROS_PER_SECOND,
            2 * MICROS_PER_SECOND,
        ),
        (NEXT_MONDAY, "N", 1, 0, 0, 0),
    ]
    check(sessions.weekly_length_percentiles, events, expected)


def test_unmatched_ride_events(check):
    events = [
        make_event(0, STARTED),
        make_event(0, STARTED),
        make_event(5, FAILED),
        make_event(DAY, DONE, user="U"),
    ]
    events += [
        make_event(7, STARTED, **NULL_IDENTIFIERS),
        make_event(7, DONE, **NULL_IDENTIFIERS),
    ]
    expected = [
        ("u", "d", "Arvelin", time_at(0), "no_done"),
        (None, None, "Arvelin", time_at(7), "no_start"),
        (None, None, "Arvelin", time_at(7), "no_done"),
    ]
    check(rides.find_unmatched_ride_events, events, expected)


def test_app_open_outcomes(check):
    events = [
        make_event(0, OPENED),
        make_event(0, OPENED),
        make_event(899.4, STARTED),
        make_event(900, STARTED),
    ]
    events += [make_event(1000, OPENED), make_event(1899.5, STARTED)]
    expected = [
        (1, time_at(0), False, None),
        (2, time_at(0), True, 899_400_000),
        (3, time_at(1000), False, None),
    ]
    check(rides.judge_app_openings, events, [("u", "d", *row) for row in expected])


def test_daily_rides_per_user(check):
    events = [
        make_event(0, STARTED, "U", "other"),
        make_event(MIDNIGHT_OFFSET_SECONDS - 1, STARTED),
        make_event(MIDNIGHT_OFFSET_SECONDS, DONE),
    ]
    events += [
        make_event(3 * DAY, FAILED),
        *[make_event(0, DONE, **NULL_IDENTIFIERS)] * 2,
    ]
    expected = [
        ("u", MONDAY, 2, 0, 2),
        ("u", TUESDAY, 0, 1, 2),
        (None, MONDAY, 0, 2, 0),
    ]
    check(rides.count_daily_rides, events, expected)


def test_peak_concurrent_rides(check):
    intervals = [
        (0, 10),
        (10, 30),
        (20, MIDNIGHT_OFFSET_SECONDS + 9),
        (25, 25),
        (40, 50),
        (MIDNIGHT_OFFSET_SECONDS, MIDNIGHT_OFFSET_SECONDS + 1),
    ]
    events = [
        make_event(start, STARTED, str(start), zone=None) for start, _ in intervals
    ]
    events += [make_event(end, DONE, str(start), delay=2) for start, end in intervals]
    expected = [
        (None, MONDAY, 4, 2, time_at(20)),
        (None, TUESDAY, 1, 2, time_at(MIDNIGHT_OFFSET_SECONDS)),
    ]
    check(rides.find_peak_concurrency, events, expected)


def test_search_outcomes(check):
    events = [
        make_event(3599, NONE_NEARBY, zone=None),
        make_event(3600, FAILED, zone="B"),
    ]
    events += [
        make_event(3600, zone="A"),
        make_event(0, NONE_NEARBY, "v", zone="A"),
        make_event(1, MAP, "v"),
    ]
    events += [
        make_event(900.5, MAP, "v", zone="A"),
        make_event(MIDNIGHT_OFFSET_SECONDS, None, zone=None),
    ]
    expected = [("A", 10, 3, 1, 1, 1, 0), (None, 0, 1, 0, 0, 0, 1)]
    check(bookings.count_search_outcomes, events, expected)


def test_booking_flag_audit(check):
    events = [
        make_event(MIDNIGHT_OFFSET_SECONDS - 1, DONE),
        make_event(MIDNIGHT_OFFSET_SECONDS, STARTED),
    ]
    events += [make_event(0, FAILED), make_event(1, RATING)]
    events += [
        make_event(900.5, f"{STARTED} "),
        make_event(MIDNIGHT_OFFSET_SECONDS, STARTED.lower(), **NULL_IDENTIFIERS),
    ]
    check(
        bookings.audit_booking_flag,
        events,
        [(MONDAY, 3, 1, 1, 1, 0), (TUESDAY, 1, 0, 0, 0, 1)],
    )


def test_daily_booking_rate(check):
    events = [
        make_event(0),
        make_event(MIDNIGHT_OFFSET_SECONDS - 1, zone=None),
        make_event(MIDNIGHT_OFFSET_SECONDS, DONE),
    ]
    events += [
        make_event(6 * DAY),
        make_event(7 * DAY),
        make_event(0, DONE, zone=None, **NULL_IDENTIFIERS),
    ]
    expected = [
        ("Arvelin", MONDAY, 2, 1, 0.5, 0.5),
        ("Arvelin", SUNDAY, 1, 0, 0.0, 1 / 3),
        ("Arvelin", NEXT_MONDAY, 1, 0, 0.0, 0.0),
        (None, MONDAY, 1, 1, 1.0, 1.0),
    ]
    check(bookings.booking_rate_per_day, events, expected)


def test_booking_rate_by_release(check):
    events = [
        make_event(0)._replace(context_app_version=None),
        make_event(0, FAILED),
        make_event(899.5),
    ]
    events += [make_event(0, DONE, **NULL_IDENTIFIERS)._replace(context_os_name=None)]
    expected = [
        ("release", "Lumo", None, 1, 1, 1, 1.0),
        ("release", "Lumo", "7.1", 1, 0, 0, 0.0),
        ("release", None, "7.1", 1, 1, 0, 1.0),
        ("system", "Lumo", None, 2, 1, 1, 0.5),
        ("system", None, None, 1, 1, 0, 1.0),
        ("all", None, None, 3, 2, 1, 2 / 3),
    ]
    check(bookings.booking_rate_per_release, events, expected)


def test_rebooking_after_failure(check):
    events = [
        make_event(0),
        make_event(100),
        make_event(999.5),
        make_event(DAY),
        make_event(DAY + 1, DONE),
        make_event(2 * DAY),
    ]
    expected = [
        (time_at(0), time_at(100), time_at(DAY), (DAY - 100) * MICROS_PER_SECOND, 1),
        (
            time_at(999.5),
            time_at(999.5),
            time_at(DAY),
            DAY * MICROS_PER_SECOND - 999_500_000,
            0,
        ),
        (time_at(2 * DAY), time_at(2 * DAY), None, None, None),
    ]
    null_device_booking = make_event(3 * DAY, DONE, device=None)
    check(
        bookings.time_to_rebook,
        [*events, null_device_booking],
        [("u", "d", *row) for row in expected],
    )


def test_event_transitions(check):
    events = [
        make_event(0),
        make_event(0),
        make_event(800, None),
        make_event(1600, DONE),
        make_event(2499.5),
    ]
    expected = [
        (MAP, MAP, 1, 0, 1 / 3),
        (MAP, DONE, 1, 0, 1 / 3),
        (MAP, None, 1, 1, 1 / 3),
        (DONE, None, 1, 0, 1.0),
    ]
    check(paths.count_transitions, events, expected)


def test_steps_to_booking(check):
    events = [
        make_event(0, None),
        make_event(1),
        make_event(1),
        make_event(8, STARTED),
        make_event(9),
        make_event(10, STARTED),
    ]
    events += [
        make_event(2000, OPENED),
        make_event(2899.5),
        make_event(2902.5, STARTED),
    ]
    expected = [
        (None, MAP, 1, MICROS_PER_SECOND, MICROS_PER_SECOND),
        (MAP, MAP, 1, 0, 0),
        (MAP, STARTED, 2, 3 * MICROS_PER_SECOND, 7 * MICROS_PER_SECOND),
    ]
    check(paths.time_steps_to_goal, events, expected)


def test_top_abandon_paths(check):
    event_paths = [
        [*"abb", None, *"bcde"],
        [*"bcde"],
        ["b", "c"],
        ["b"],
        [None],
        ["a", FAILED],
    ]
    events = [
        make_event(step, name, user=str(user))
        for user, event_path in enumerate(event_paths)
        for step, name in enumerate(event_path)
    ]
    expected = [
        ("Lumo", 1, [*"bcde"], 2),
        ("Lumo", 2, ["b"], 1),
        ("Lumo", 3, ["b", "c"], 1),
    ]
    check(paths.rank_abandon_paths, events, expected)


def test_frequent_event_sets(check):
    baskets = [["a", "a", "b", DONE], ["b", "a"], ["a", "c"], *[[None]] * 37]
    events = [
        make_event(899.5 * n, name)
        for n, basket in enumerate(baskets)
        for name in basket
    ]
    expected = [(["a"], 3, 1), (["b"], 2, 1), (["a", "b"], 2, 1)]
    check(paths.find_frequent_event_sets, events, expected)


def test_user_profiles(check):
    events = [
        make_event(MIDNIGHT_OFFSET_SECONDS - 1, DONE, zone="B"),
        make_event(MIDNIGHT_OFFSET_SECONDS, DONE, "U", "D", zone="A"),
    ]
    events += [
        *[make_event(0, device=None, zone=None)] * 2,
        make_event(0, **NULL_IDENTIFIERS),
    ]
    events += [make_event(5, user="", zone=None)]
    expected = [
        ("u", 1, time_at(0), time_at(MIDNIGHT_OFFSET_SECONDS), 2, 2, 1, 2, "A"),
        ("", 1, time_at(5), time_at(5), 1, 1, 0, 0, None),
    ]
    check(users.profile_users, events, expected)


def test_weekly_retention(check):
    next_week_start = 6 * DAY + MIDNIGHT_OFFSET_SECONDS
    events = [
        make_event(next_week_start - 1),
        make_event(next_week_start, STARTED, "U", "other"),
        make_event(0, FAILED, "v"),
    ]
    events += [
        make_event(next_week_start, STARTED, "w"),
        make_event(21 * DAY, user="w"),
        make_event(0, **NULL_IDENTIFIERS),
    ]
    expected = [
        (MONDAY, False, 0, 2, 2, 0, 1.0),
        (MONDAY, False, 1, 2, 1, 1, 0.5),
        (NEXT_MONDAY, True, 0, 1, 1, 1, 1.0),
        (NEXT_MONDAY, True, 2, 1, 1, 0, 1.0),
    ]
    check(users.follow_weekly_cohorts, events, expected)


def test_identity_clusters(check):
    edges = [("c", "x"), ("B", "X"), ("b", "y"), ("d", "y")]
    edges += [("x", ""), ("z", ""), ("", "x"), (None, "w")]
    expected = [
        *((user, "b", 3, 2) for user in "bcd"),
        ("x", "x", 1, 0),
        ("z", "z", 1, 0),
    ]
    check(
        identity.cluster_users, [make_event(0, MAP, *edge) for edge in edges], expected
    )


def test_cross_device_sessions(check):
    events = [
        make_event(0, MAP, "b", "x"),
        make_event(800, DONE, None, "X"),
        make_event(1600, MAP, "a", "y"),
    ]
    events += [
        make_event(2499.5, MAP, "A", "x"),
        make_event(0, MAP, "c", None),
        make_event(0, MAP, None, "w"),
    ]
    expected = [
        ("a", time_at(0), time_at(1600), 3, 2, 2, "Y"),
        ("a", time_at(2499.5), time_at(2499.5), 1, 1, 1, "N"),
        ("c", time_at(0), time_at(0), 1, 1, 0, "N"),
    ]
    check(identity.summarize_cluster_sessions, events, expected)


def test_event_name_catalog(check):
    names = [STARTED, STARTED, "x\nRide Done", OPENED, DONE.upper(), "", None]
    expected = [
        (STARTED, 2, time_at(0), True, False, True, True),
        ("x\nRide Done", 1, time_at(2), True, True, False, False),
        (OPENED, 1, time_at(3), False, False, True, False),
        *(
            (name, 1, time_at(n), False, False, False, False)
            for n, name in enumerate(names[4:], 4)
        ),
    ]
    check(
        stored_events.catalog_event_names,
        [make_event(*row) for row in enumerate(names)],
        expected,
    )


def test_duplicate_events(check):
    events = [make_event(0), make_event(0), make_event(0, user="U", delay=9)]
    events += [make_event(0.000001), make_event(0, MAP.lower())]
    events += [
        make_event(0, None, zone=zone, **NULL_IDENTIFIERS) for zone in (None, "")
    ]
    expected = [
        ("u", "d", MAP, time_at(0), 3, 2, time_at(1), time_at(9)),
        (None, None, None, time_at(0), 2, 2, time_at(1), time_at(1)),
    ]
    check(stored_events.find_duplicate_events, events, expected)


def test_delivery_delays(check):
    events = [
        make_event(0, delay=900),
        make_event(901, delay=-1),
        make_event(0, delay=900.5, user="U"),
    ]
    events += [
        make_event(0, delay=DAY, **NULL_IDENTIFIERS),
        make_event(0, delay=DAY + 1, **NULL_IDENTIFIERS),
    ]
    expected = [
        (MONDAY, "Lumo", 3, 1, 1, 0, 1, 900_500_000),
        (TUESDAY, "Lumo", 2, 0, 2, 1, 0, (DAY + 1) * MICROS_PER_SECOND),
    ]
    check(stored_events.measure_delivery_delays, events, expected)


def test_constraint_violations(spark):
    rows = [(1, *make_event(0, zone=zone)) for zone in ("🛴" * 7, "", None)]
    rows += [(2, *make_event(0, zone="Arvelin "))]
    rows += [(2, *make_event(0, zone="x" * 20)._replace(created_at=None))]
    actual_df = deliveries.count_constraint_violations(
        create_small_df(spark, rows, BATCHES_SCHEMA)
    )
    expected = [
        (2, "business_zoned", "too_long", 2, 20),
        (2, "created_at", "missing", 1, None),
    ]
    assert as_multiset(actual_df) == as_multiset(expected)


def test_response_formats(spark):
    cases = [
        ("agency_csv", None, "empty", 0),
        ("agency_csv", "{cut", "json", 4),
        ("agency_csv", " {}", "delimited", 3),
        ("legacy_fixed", "🛴", "fixed_width", 1),
        ("track_batches", " []", "uncovered", 3),
        ("track_batches", "", "empty", 0),
    ]
    rows = [(n, *case[:2]) for n, case in enumerate(cases)]
    responses_df = create_small_df(spark, rows, RESPONSES_SCHEMA)
    expected = [
        (n, feed, *expected_values)
        for n, (feed, _, *expected_values) in enumerate(cases)
    ]
    assert as_multiset(
        deliveries.detect_response_formats(responses_df, TEXT_FEEDS)
    ) == as_multiset(expected)


def test_reconcile_deliveries(spark):
    stored_df = make_events_df(
        spark, [make_event(0, zone=None), make_event(1, zone="")]
    )
    batch_9 = [
        make_event(0, zone=""),
        make_event(1, zone=""),
        make_event(2),
        make_event(2),
        make_event(3, zone="Too long"),
    ]
    batch_10 = [make_event(2), make_event(2), make_event(2, user="U")]
    records_df = make_records_df(spark, batch_9, "9").union(
        make_records_df(spark, batch_10, "10")
    )
    expected = [(9, 5, 1, 1, 0, 1, 2), (10, 3, 0, 0, 2, 0, 1)]
    assert as_multiset(deliveries.reconcile(records_df, stored_df)) == as_multiset(
        expected
    )
