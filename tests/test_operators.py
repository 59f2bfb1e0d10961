import itertools
import math
import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kickstand.operators import markov, slices
from kickstand.operators import timeline as timelines
from kickstand.operators.bloom import required_blocks, build_filter, probe_filter
from kickstand.operators.components import connected_components
from kickstand.operators.heavy_keys import HOT_KEY_ROWS_SETTING
from kickstand.operators.itemsets import find_frequent_itemsets
from kickstand.operators.joins import join_on, lookup_join
from kickstand.operators.markov import hitting_probabilities
from kickstand.operators.percentiles import exact_percentiles
from kickstand.operators.slices import SLICE
from kickstand.operators.spans import agg_count, merge_spans, sessionize
from kickstand.operators.timeline import Timeline
from kickstand.runtime import create_small_df
from tests.helpers import time_at, as_multiset, physical_plan

GAP_SECONDS = 600
GAP_US = GAP_SECONDS * 1_000_000
POINTS_SCHEMA = "key string, time timestamp_ntz, value bigint"

points_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "a", "a", "b", None]),
        st.integers(0, 40).map(lambda i: time_at(i * 200)),
        st.none() | st.integers(0, 9),
    ),
    min_size=20,
    max_size=80,
)
few_examples = settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def non_null_values(points):
    return [value for _, value in points if value is not None]


def compute_expected_metrics(rows):
    points_by_key = defaultdict(list)
    for key, time, value in sorted(
        rows, key=lambda row: (row[1], row[2] is None, row[2])
    ):
        points_by_key[key].append((time, value))
    for key, points in points_by_key.items():
        boundaries = [
            (b[0] - a[0]).total_seconds() >= GAP_SECONDS
            for a, b in itertools.pairwise(points)
        ]
        session_ids = list(itertools.accumulate(boundaries, initial=0))
        for i, (time, value) in enumerate(points):
            start = session_ids.index(session_ids[i])
            end = start + session_ids.count(session_ids[i])
            preceding = non_null_values(points[:i])
            running_values = non_null_values(points[: i + 1])
            following = non_null_values(points[i + 1 :])
            session_preceding = non_null_values(points[start:i])
            session_following = non_null_values(points[i + 1 : end])
            yield (
                key,
                time,
                value,
                sum(running_values) if running_values else None,
                max(preceding, default=None),
                preceding[0] if preceding else None,
                preceding[-1] if preceding else None,
                following[0] if following else None,
                any(
                    session_value > 6
                    for session_value in non_null_values(points[start:end])
                ),
                points[start],
                session_preceding[-1] if session_preceding else None,
                session_following[0] if session_following else None,
                session_ids[i],
            )


def compute_timeline_metrics(timeline):
    value = F.col("value")
    return timeline.with_sessions(
        total=timelines.running_total(value),
        greatest=timelines.max_before(value),
        first=timelines.first_before(value),
        previous=timelines.previous_value(value),
        following=timelines.next_value(value),
        any_large=timelines.any_in_session(value > 6),
        session_first=timelines.first_in_session(F.struct("time", "value")),
        session_previous=timelines.previous_in_session(value),
        session_following=timelines.next_in_session(value),
    ).rows.drop(SLICE)


def make_timeline(spark, rows):
    return Timeline.of(
        create_small_df(spark, rows, POINTS_SCHEMA), ["key"], ["time", "value"], GAP_US
    )


@pytest.mark.parametrize("heavy_rows", [2, 12, 1000])
@few_examples
@given(rows=points_strategy)
def test_metrics_are_independent_of_hot_key_threshold(
    spark, set_conf, heavy_rows, rows
):
    set_conf(HOT_KEY_ROWS_SETTING, heavy_rows)
    assert as_multiset(
        compute_timeline_metrics(make_timeline(spark, rows))
    ) == as_multiset(compute_expected_metrics(rows))


def test_slices_all_keys_when_hot_key_count_exceeds_limit(spark, set_conf, monkeypatch):
    set_conf(HOT_KEY_ROWS_SETTING, 10)
    monkeypatch.setattr(slices, "MAX_NAMED_KEYS", 2)
    monkeypatch.setattr(slices, "UNNAMED_KEY_TOLERANCE", 1)
    rows = [(key, time_at(i * 400), i % 7) for key in "abcd" for i in range(30)]
    timeline = make_timeline(spark, rows)
    assert timeline.rows.where(F.col(SLICE).isNull()).isEmpty()
    assert as_multiset(compute_timeline_metrics(timeline)) == as_multiset(
        compute_expected_metrics(rows)
    )


@pytest.mark.parametrize(
    ("seconds_apart", "by_rank"),
    [(60, False), (0.1, False), (0, True)],
    ids=["busy key", "crowded key", "flood of copies"],
)
def test_window_partitions_stay_below_hot_key_threshold(
    spark, set_conf, seconds_apart, by_rank
):
    set_conf(HOT_KEY_ROWS_SETTING, 500)
    rows = [("heavy", time_at(i * seconds_apart), 1) for i in range(4000)]
    rows += [(f"key{i}", time_at(i), 1) for i in range(4000)]
    timeline = make_timeline(spark, rows)
    assert (
        timeline.rows.groupBy("key", SLICE).count().agg(F.max("count")).first()[0] < 500
    )
    assert bool(timeline.rows.inputFiles()) == by_rank
    numbered_df = timeline.measure(number=timelines.running_total(F.col("value"))).rows
    row_numbers = [row.number for row in numbered_df.where("key = 'heavy'").collect()]
    assert sorted(row_numbers) == list(range(1, 4001))


@few_examples
@given(rows=points_strategy, cut=st.integers(0, 20))
def test_merged_partial_sessions_match_full_sessionization(spark, rows, cut):
    def build_sessions(batch):
        batch_df = create_small_df(spark, batch, POINTS_SCHEMA)
        return sessionize(batch_df, ["key"], "time", GAP_US, {"n": agg_count()})

    times_by_session = defaultdict(list)
    for key, time, *_, session in compute_expected_metrics(rows):
        times_by_session[key, session].append(time)
    partial_sessions_df = build_sessions(rows[:cut]).union(build_sessions(rows[cut:]))
    assert as_multiset(
        merge_spans(partial_sessions_df, ["key"], GAP_US, {"n": F.sum})
    ) == as_multiset(
        (*session, min(times), max(times), len(times))
        for session, times in times_by_session.items()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_avoids_partition_skew_on_hot_keys(
    spark, set_conf, no_broadcasts, how
):
    set_conf(HOT_KEY_ROWS_SETTING, 500)
    set_conf("spark.sql.adaptive.enabled", False)
    key_expr = (
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'unlisted' ELSE string(id) END AS key"
    )
    skewed_df = spark.range(6000, numPartitions=8).selectExpr(key_expr)
    lookup_rows = [(None, 0), *((str(i), i) for i in range(0, 6000, 2))]
    lookup_df = create_small_df(spark, lookup_rows, "key string, value int")

    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    assert as_multiset(joined_df) == as_multiset(
        join_on(skewed_df, lookup_df, ["key"], how)
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) <= 500


def test_lookup_join_with_small_table_avoids_shuffle(spark, slice_early):
    skewed_df = spark.range(6000).selectExpr("id % 2 AS key")
    lookup_df = create_small_df(spark, [(1,)], "key bigint")
    assert "Exchange hashpartitioning" not in physical_plan(
        lookup_join(skewed_df, lookup_df, ["key"], "left")
    )


def test_percentiles_are_exact(spark):
    rng = random.Random(0)
    groups = {
        "wide": [int(math.exp(rng.uniform(0, 40))) for _ in range(2000)],
        "one band": [10**9 + rng.randrange(500) for _ in range(1001)],
        "mostly zero": [0] * 90 + list(range(10)),
        None: [7],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    percents = {"p1": 1, "p50": 50, "p90": 90, "p99": 99, "top": 100}
    df = create_small_df(spark, rows, "g string, v long")

    def percentile(values, percent):
        return sorted(values)[math.ceil(len(values) * percent / 100) - 1]

    assert as_multiset(exact_percentiles(df, ["g"], "v", percents, "n")) == as_multiset(
        (
            name,
            len(values),
            *(percentile(values, percent) for percent in percents.values()),
        )
        for name, values in groups.items()
    )


def test_connected_components_on_long_path_star_and_cycle(spark):
    path_nodes = random.Random(0).sample(range(1000), 300)
    edges = [
        *itertools.pairwise(path_nodes),
        *((5000, leaf) for leaf in range(2000, 2300)),
    ]
    edges += [(3000, 3001), (3001, 3002), (3002, 3000), (3001, 3000), (4000, 4000)]
    nodes_by_component = defaultdict(set)
    components_df = connected_components(
        create_small_df(spark, edges, "node int, other int")
    )
    for node, component in components_df.collect():
        nodes_by_component[component].add(node)
    expected = [set(path_nodes), {5000, *range(2000, 2300)}, {3000, 3001, 3002}, {4000}]
    assert sorted(nodes_by_component.values(), key=min) == expected


@pytest.mark.parametrize("block_states", [500, 1])
def test_hitting_probabilities(spark, block_states):
    transitions = [
        ("open", "open", 1),
        ("open", "goal", 49),
        ("open", "help", 50),
        ("help", None, 5),
        ("goal", None, 49),
    ]
    transitions_df = create_small_df(
        spark, transitions, "state string, next_state string, moves bigint"
    )
    actual = sorted(
        map(
            tuple, hitting_probabilities(transitions_df, "goal", block_states).collect()
        )
    )
    prob_from_open = pytest.approx(49 / 99, abs=1e-11)
    assert actual == [("goal", 49, 1), ("help", 5, 0), ("open", 100, prob_from_open)]


def test_large_slowly_absorbing_markov_chain_converges_in_few_passes(
    spark, monkeypatch
):
    rng, num_states = random.Random(0), 1200
    goal, end = num_states, num_states + 1
    counts = np.zeros((num_states, num_states + 2))
    for state in range(num_states):
        counts[state, [state, state ^ 1]] = 99_800, 198
        counts[state, rng.randrange(20)] += 1
        counts[state, rng.choice([goal, end, rng.randrange(num_states)])] += 1
    transition_probs = counts / counts.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_states) - transition_probs[:, :num_states], transition_probs[:, goal]
    )

    state_names = [*map(str, range(end)), None]
    transitions = [
        (state_names[src], state_names[dst], int(counts[src, dst]))
        for src, dst in np.argwhere(counts)
    ]
    transitions_df = create_small_df(
        spark, transitions, "state string, next_state string, moves bigint"
    )
    monkeypatch.setattr(markov, "_exits", exits_spy := Mock(wraps=markov._exits))
    actual = (
        hitting_probabilities(transitions_df, str(goal))
        .orderBy(F.col("state").cast("int"))
        .collect()
    )
    assert [row.probability for row in actual] == pytest.approx(expected, abs=1e-9)
    assert exits_spy.call_count <= 3


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(40_000).select(
        "id", F.md5(F.col("id").cast("string")).alias("value")
    )
    num_blocks = required_blocks(20_000)
    bloom = build_filter(values_df.where("id < 20000"), "value", num_blocks)
    probed_df = probe_filter(values_df, "value", bloom, num_blocks, "maybe")
    hits = dict(
        probed_df.groupBy(F.col("id") < 20_000).agg(F.count_if("maybe")).collect()
    )
    assert hits[True] == 20_000
    assert hits[False] < 200


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(0)
    baskets = [
        (sorted(rng.sample("abcdefg", rng.randint(0, 6))), rng.randint(1, 3))
        for _ in range(200)
    ]
    support = Counter()
    for items, weight in baskets:
        for size in (1, 2, 3):
            support.update(dict.fromkeys(itertools.combinations(items, size), weight))
    baskets_df = create_small_df(spark, baskets, "items array<string>, n bigint")
    actual_df = find_frequent_itemsets(baskets_df, ["n"], 60, 3)
    assert as_multiset(actual_df) == as_multiset(
        entry for entry in support.items() if entry[1] >= 60
    )
