"""Tests for sessionization, covering hand-computed examples and physical plan structure."""

import pytest

from kickstand.analytics import sessions
from kickstand.analytics.bookings import count_funnel
from kickstand.analytics.paths import time_steps_to_goal
from kickstand.analytics.rides import pair_rides, time_to_start
from kickstand.analytics.search import WordSearch, search_event_names
from kickstand.functions.row_hash import with_row_hash
from kickstand.operators.heavy_keys import HOT_KEY_ROWS_SETTING
from kickstand.rules import (
    APP_OPENED,
    RATING_SCREEN,
    RIDE_DONE,
    RIDE_STARTED,
    SessionRules,
)
from kickstand.sources.inputs import read_events
from tests.helpers import (
    time_at,
    as_multiset,
    make_event,
    make_events_df,
    physical_plan,
)

MICROS_PER_SECOND = 1_000_000

# Input: user, offset in seconds, event name.
# Expected: gap in minutes, ride count, session number, booking flag, anchor event, seconds since anchor.
WORKED_EXAMPLE_ROWS = [
    ("A", 0, APP_OPENED, 0, 0, 0, "Y", None, None),
    ("a", 60, RIDE_STARTED, 1, 0, 0, "Y", APP_OPENED, 60),
    ("A", 960, RIDE_DONE, 15, 1, 1, "Y", RIDE_STARTED, 900),
    ("A", 1859.4, RATING_SCREEN, 14, 1, 1, "Y", None, None),
    ("A", 2758.9, APP_OPENED, 15, 1, 2, "N", None, None),
    ("a", 2790, "Signup Screen", 0, 1, 2, "N", None, None),
    ("C", 0, RIDE_STARTED, 0, 0, 0, "Y", None, None),
    ("D", 0, "Search", 0, 0, 0, "Y", None, None),
    ("D", 300, RIDE_DONE, 5, 1, 0, "Y", "Search", 300),
    ("E", 0, "Ride Started - Failed", 0, 0, 0, "Y", None, None),
    (None, 0, None, 0, 0, 0, "N", None, None),
    (None, 840, "Search", 14, 0, 0, "N", None, None),
]


@pytest.fixture
def worked_events(spark):
    return make_events_df(
        spark,
        [
            make_event(row[1], row[2], user=row[0])
            for row in reversed(WORKED_EXAMPLE_ROWS)
        ],
    )


def test_simple_labels_sorted_by_user_and_time(worked_events):
    labelled = sessions.sort_by_user_and_time(
        sessions.label_events(worked_events)
    ).collect()
    assert [(row.anonymous_id, *row[8:]) for row in labelled] == [
        (r[0], *r[3:7]) for r in WORKED_EXAMPLE_ROWS
    ]


def test_labelling_preserves_row_hash(worked_events):
    hashed_df = with_row_hash(worked_events)
    assert as_multiset(
        sessions.label_events(hashed_df).select(*hashed_df.columns)
    ) == as_multiset(hashed_df)


def test_extended_labels_sorted_by_user_and_time(worked_events):
    labelled_df = sessions.sort_by_user_and_time(
        sessions.label_events_with_intervals(worked_events)
    )
    assert [tuple(row[6:]) for row in labelled_df.collect()] == [
        (rides, session, flag, anchor, name, seconds and seconds * MICROS_PER_SECOND)
        for _, _, name, _, rides, session, flag, anchor, seconds in WORKED_EXAMPLE_ROWS
    ]


def test_session_rules_override_gap_and_booking_patterns(worked_events):
    rules = SessionRules(gap_minutes=360, booking_patterns=("Sign",))
    summary_df = sessions.summarize_sessions(worked_events, rules)
    booked_df = summary_df.where("succesful_booking = 'Y'")
    assert as_multiset(booked_df) == as_multiset(
        [("a", "d", 0, time_at(0), time_at(2790), 6, 1, "Y")]
    )


def test_rejects_session_gap_below_one_minute():
    with pytest.raises(ValueError, match="gap_minutes"):
        SessionRules(gap_minutes=0)


def test_only_rides_up_to_two_hours_bridge_inactivity_gaps(spark):
    rows = [make_event(0, RIDE_STARTED), make_event(1000), make_event(7200, RIDE_DONE)]
    rows += [
        make_event(0, RIDE_STARTED, user="v"),
        make_event(7200.000001, RIDE_DONE, user="v"),
    ]
    actual_df = sessions.summarize_ride_aware_sessions(make_events_df(spark, rows))
    expected = [("u", 3, 2), ("v", 1, 0), ("v", 1, 0)]
    assert as_multiset(
        actual_df.select("user_key", "events", "bridged_gaps")
    ) == as_multiset(expected)


def test_funnel_tracks_session_across_slices(spark, slice_early):
    event_names = {3: "b", 10: "a", 11: "c", 20: "b", 21: "d", 30: "c"}
    rows = [make_event(i * 800, event_names.get(i)) for i in range(40)]
    funnel_df = count_funnel(make_events_df(spark, rows), stages="abcd").orderBy(
        "stage_no"
    )
    assert [row.sessions for row in funnel_df.collect()] == [1, 1, 1, 0]


def test_search_matches_whole_words(spark):
    event_names = ["RIDE_failed", "Rides Failed", "Ride\xa0Done", "Geöffnet", None]
    searches = {
        "ride": WordSearch(("Ride",)),
        "none": WordSearch(no_words=("failed", "ge", "done")),
    }
    actual_df = search_event_names(
        make_events_df(spark, [make_event(0, name) for name in event_names]), searches
    )
    assert as_multiset(actual_df.select("search_name", "event_name")) == as_multiset(
        [
            ("ride", "RIDE_failed"),
            ("ride", "Ride\xa0Done"),
            ("none", "Geöffnet"),
            ("none", None),
        ]
    )
    with pytest.raises(ValueError, match="not one word"):
        WordSearch(("two words",))


@pytest.mark.parametrize(
    "label", [sessions.label_events, sessions.label_events_with_intervals]
)
def test_labelling_without_skew_uses_one_shuffle_one_sort_and_no_python_udfs(
    spark, small_dir, label
):
    plan = physical_plan(label(read_events(spark, small_dir)))
    assert plan.count("Exchange") == 1
    assert plan.count("Sort [") == 1
    assert "Python" not in plan


def test_slicing_hot_keys_requires_no_join(spark, small_dir, slice_early):
    plan = physical_plan(
        sessions.label_events_with_intervals(read_events(spark, small_dir))
    )
    assert "Union" in plan
    assert "Join" not in plan


@pytest.mark.parametrize("analysis", [time_to_start, time_steps_to_goal])
def test_sliced_plan_scans_events_at_most_twice(spark, small_dir, set_conf, analysis):
    set_conf(HOT_KEY_ROWS_SETTING, "100")
    events_df = read_events(spark, small_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert analysis(events_df.mapInArrow(count_rows, events_df.schema)).collect()
    # The first scan only samples the keys.
    assert rows_read.value == (1 + 2) * events_df.count()


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    events_df = read_events(spark, small_dir)
    assert "received_at" not in physical_plan(sessions.summarize_sessions(events_df))
    rides_plan = physical_plan(pair_rides(events_df))
    assert "PushedFilters: [In(event_name" in rides_plan
    assert "context_os_name" not in rides_plan
