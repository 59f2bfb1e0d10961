"""Path analysis of how users navigate the app within a session."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.analytics.sequences import event_sessions, build_event_timeline, named
from kickstand.functions.times import micros_between
from kickstand.operators.itemsets import find_frequent_itemsets
from kickstand.operators.joins import lookup_join
from kickstand.operators.markov import hitting_probabilities
from kickstand.operators.percentiles import exact_percentiles
from kickstand.operators.spans import SpanAggregate
from kickstand.operators.timeline import (
    WindowMeasure,
    any_in_session,
    first_in_session,
    next_in_session,
    previous_in_session,
)
from kickstand.rules import DEFAULT_RULES, RIDE_STARTED, SessionRules
from kickstand.runtime import materialize
from kickstand.schema import SEQUENCE_KEYS


def _event_transitions(
    events: DataFrame, rules: SessionRules, **measures: WindowMeasure
) -> DataFrame:
    """Return events with a non-null name, adding the session's next event name as ``to_event``."""
    timeline = build_event_timeline(events, "event_name", rules=rules).with_sessions(
        to_event=next_in_session(F.col("event_name")), **measures
    )
    return timeline.rows.where(F.col("event_name").isNotNull())


def _is_after_goal(goal: str) -> WindowMeasure:
    """Build a measure that is true if the goal occurred earlier in the session, otherwise null."""
    return previous_in_session(F.when(named(goal), True))


def count_transitions(
    events: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Count transitions between consecutive events. A null ``to_event`` marks the session end."""
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_event"))
    return (
        _event_transitions(events, rules, booked=any_in_session(rules.marks_booking()))
        .groupBy(F.col("event_name").alias("from_event"), "to_event")
        .agg(
            F.count("*").alias("transitions"),
            F.count_if(~F.col("booked")).alias("in_unbooked"),
        )
        .withColumn("share", F.col("transitions") / outgoing_total)
    )


def chance_of_goal(
    events: DataFrame, goal: str = RIDE_STARTED, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the probability of reaching the goal from each event name using a Markov chain."""
    transition_counts = (
        _event_transitions(events, rules, past_goal=_is_after_goal(goal))
        .where("past_goal IS NULL")
        .groupBy(
            F.col("event_name").alias("state"),
            F.when(~named(goal), F.col("to_event")).alias("next_state"),
        )
        .agg(F.count("*").alias("moves"))
    )
    return hitting_probabilities(transition_counts, goal).withColumnRenamed(
        "state", "event_name"
    )


def time_steps_to_goal(
    events: DataFrame, goal: str = RIDE_STARTED, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the median and maximum duration of each step up to a session's first goal event."""
    timeline = build_event_timeline(events, "event_name", rules=rules).with_sessions(
        before=previous_in_session(F.struct("event_name", "created_at")),
        has_goal=any_in_session(named(goal)),
        past_goal=_is_after_goal(goal),
    )
    steps = timeline.rows.where(
        "has_goal AND past_goal IS NULL AND before IS NOT NULL"
    ).select(
        F.col("before.event_name").alias("from_event"),
        F.col("event_name").alias("to_event"),
        micros_between("before.created_at", "created_at").alias("length_us"),
    )
    percentiles = {"median_us": 50, "max_us": 100}
    return exact_percentiles(
        steps, ("from_event", "to_event"), "length_us", percentiles, count_as="steps"
    )


def rank_abandon_paths(
    events: DataFrame,
    steps: int = 4,
    top: int = 20,
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Rank the most common exit paths of unbooked sessions for each operating system.

    Consecutive events with the same name count as one step. Both rankings apply their top-N limit
    before the shuffle, so neither a very large session nor a dominant OS causes a skewed task.
    """
    timeline = build_event_timeline(
        events, "context_os_name", rules=rules
    ).with_sessions(
        name_before=previous_in_session(F.col("event_name")),
        first=first_in_session(F.struct("context_os_name")),
        booked=any_in_session(rules.marks_booking()),
    )
    is_new_step = F.isnotnull("event_name") & ~F.equal_null("event_name", "name_before")
    session_keys = (*SEQUENCE_KEYS, "sess_count")
    order_cols = ("created_at", "received_at", "event_name")
    latest_first = Window.partitionBy(*session_keys).orderBy(*map(F.desc, order_cols))
    most_common_first = Window.partitionBy("context_os_name").orderBy(
        F.desc("sessions"), "path"
    )
    last_steps = F.sort_array(
        F.collect_list(F.struct("from_end", "event_name")), asc=False
    )
    return (
        timeline.rows.where(is_new_step & ~F.col("booked"))
        .select(*session_keys, *order_cols, "first.context_os_name")
        .withColumn("from_end", F.row_number().over(latest_first))
        .where(F.col("from_end") <= steps)
        .groupBy(*session_keys, "context_os_name")
        .agg(last_steps["event_name"].alias("path"))
        .groupBy("context_os_name", "path")
        .agg(F.count("*").alias("sessions"))
        .withColumn("path_rank", F.row_number().over(most_common_first))
        .where(F.col("path_rank") <= top)
        .select("context_os_name", "path_rank", "path", "sessions")
    )


def find_frequent_event_sets(
    events: DataFrame,
    min_percent: int = 5,
    max_size: int = 4,
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Find event name sets in at least ``min_percent`` percent of sessions, with booking counts.

    A name with fewer events than the minimum support count cannot be frequent. Pruning such names
    first keeps each session's itemset small, regardless of event name cardinality.
    """
    min_support = (event_sessions(events, rules).count() * min_percent + 99) // 100
    common_names = (
        events.groupBy("event_name")
        .count()
        .where(F.col("count") >= min_support)
        .select("event_name", F.col("event_name").alias("common_name"))
    )
    distinct_names = SpanAggregate(
        F.collect_set("common_name"),
        lambda sets: F.sort_array(F.array_distinct(F.flatten(F.collect_set(sets)))),
    )
    tagged_events = lookup_join(
        events, materialize(common_names, "common-names"), ("event_name",), "left"
    )
    baskets = event_sessions(tagged_events, rules, items=distinct_names).select(
        "items",
        F.lit(1).alias("sessions"),
        F.col("booked").cast("int").alias("booked_sessions"),
    )
    itemsets = find_frequent_itemsets(
        baskets, ("sessions", "booked_sessions"), min_support, max_size
    )
    return itemsets.withColumnRenamed("items", "event_names")
