"""Build the session tables and refresh them incrementally."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.analytics.sequences import with_keys
from kickstand.analytics.sessions import (
    SUMMARY_MERGE_FUNCTIONS,
    label_events_incrementally,
    summarize_sessions,
)
from kickstand.functions.times import days_between, micros_between
from kickstand.loads.delta import insert_new_rows, find_new_rows
from kickstand.loads.ingest import load_deliveries, quarantine_invalid
from kickstand.operators.heavy_keys import find_hot_keys_from_counts, find_hot_keys
from kickstand.operators.joins import (
    lookup_join,
    semi_join,
    anti_join,
    split_by_bloom_filter,
)
from kickstand.operators.spans import SpanAggregate, merge_spans
from kickstand.rules import DEFAULT_RULES, SessionRules
from kickstand.runtime import fits_broadcast, materialize
from kickstand.schema import EVENT_COLUMNS, SEQUENCE_KEYS
from kickstand.sources.datasets import Dataset
from kickstand.storage.merge import merge_rows, read_affected_partitions
from kickstand.storage.table import Table
from kickstand.storage.tables import EVENTS, EVENTS_BY_USER, SESSIONS, daily_table
from kickstand.storage.warehouse import Transaction, Warehouse

SESSION_KEY = (*SEQUENCE_KEYS, "sess_count")

SESSION_REPORT = daily_table(
    "session_report", SESSIONS.declaration, "session_date", "session_start"
).with_columns("distinct_events bigint")
EVENT_SESSIONS = EVENTS_BY_USER.named("event_sessions").with_columns(
    "minute_diff_between_events int, running_ride_count bigint, sess_count bigint, "
    "succesful_booking string"
)


def load_and_report_sessions(
    warehouse: Warehouse, dataset: Dataset, rules: SessionRules = DEFAULT_RULES
) -> None:
    """Load a dataset into the event table, then build the session report from the stored events.

    The rebuild is skipped if neither the events nor the rules have changed since the last build.
    """
    load_deliveries(warehouse, dataset, EVENTS)
    # Rows with the same hash have the same timestamps, so no hash is counted in two spans.
    distinct_count = SpanAggregate(F.count_distinct("col_hash"), F.sum)
    with warehouse.transaction() as tx:
        _rebuild_if_stale(
            tx, SESSION_REPORT, EVENTS, rules, distinct_events=distinct_count
        )


def _rebuild_if_stale(
    tx: Transaction,
    sessions: Table,
    events: Table,
    rules: SessionRules,
    **extra_aggregates: SpanAggregate,
) -> None:
    signature = _session_input_signature(tx, events, rules)
    if tx.marks.get(sessions.name) != signature:
        tx.overwrite(
            sessions, summarize_sessions(tx.read(events), rules, **extra_aggregates)
        )
        tx.marks[sessions.name] = signature


def _session_input_signature(
    tx: Transaction, events: Table, rules: SessionRules
) -> str:
    return f"{events.name} {tx.revision(events)} {rules}"


def refresh_sessions(
    warehouse: Warehouse,
    records: DataFrame,
    rules: SessionRules = DEFAULT_RULES,
    events: Table = EVENTS,
) -> DataFrame:
    """Load a delta into the event table and merge it into the session table in one transaction.

    The session table is fully rebuilt if it is missing or another job has changed the events.
    Otherwise sessionization reads no historical events: the stored sessions of affected sequences
    are merged with the delta's sessions, which may extend, combine and renumber them. Returns the
    changes, with ``merge_action`` set to 'inserted', 'updated' or 'deleted'. Deleted rows contain
    their previous values.
    """
    with warehouse.transaction() as tx:
        _rebuild_if_stale(tx, SESSIONS, events, rules)
        delta = summarize_sessions(insert_new_rows(tx, events, records), rules)
        delta = materialize(delta, "delta-sessions")
        stored = read_affected_partitions(tx, SESSIONS, delta, session_date=None)
        existing = semi_join(stored, delta, SEQUENCE_KEYS).select(*SESSIONS.columns)
        compared = _compute_session_changes(existing, delta, rules)
        changes = materialize(compared.where("NOT old <=> new"), "session-changes")
        upserts, deletes = (
            changes.where(F.col(side).isNotNull()).select(*SESSION_KEY, f"{side}.*")
            for side in ("new", "old")
        )
        merge_rows(tx, SESSIONS, SESSION_KEY, upserts, deleted=deletes)
        tx.marks[SESSIONS.name] = _session_input_signature(tx, events, rules)

    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .otherwise("updated")
    )
    changelog = changes.withColumn("shown", F.coalesce("new", "old"))
    return changelog.select(*SESSION_KEY, "shown.*", action.alias("merge_action"))


def _compute_session_changes(
    existing: DataFrame, delta: DataFrame, rules: SessionRules
) -> DataFrame:
    """Return ``old`` and ``new`` values per session key, null where the session does not exist.

    Each merged session collects the existing sessions it was built from. Both versions are then
    co-partitioned by sequence and can be compared without another shuffle.
    """
    values = F.struct(*(name for name in SESSIONS.columns if name not in SESSION_KEY))

    def build_version(side: str) -> Column:
        return F.struct(
            "sess_count", F.lit(side).alias("side"), values.alias("session")
        )

    def select_version(side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col("session"))).alias(side)

    spans = existing.withColumn("former", build_version("old")).unionByName(
        delta, allowMissingColumns=True
    )
    merge_functions = {**SUMMARY_MERGE_FUNCTIONS, "former": F.collect_list}
    return (
        merge_spans(spans, SEQUENCE_KEYS, rules.gap_us, merge_functions)
        .select(
            *SEQUENCE_KEYS, F.inline(F.array_append("former", build_version("new")))
        )
        .groupBy(*SESSION_KEY)
        .agg(select_version("old"), select_version("new"))
    )


def refresh_event_sessions(
    warehouse: Warehouse, records: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> None:
    """Add a delta to the per-event session table, recomputing only the sessions it can change.

    In each affected sequence, sessions are recomputed starting one session gap before the first new
    event. Only the affected users' buckets are read, and only the date partitions covering those
    sessions are rewritten within them. This avoids re-sorting a high-volume sequence's history.
    """
    with warehouse.transaction() as tx:
        valid = quarantine_invalid(tx, EVENT_SESSIONS, records).select(*EVENT_COLUMNS)
        delta = with_keys(
            materialize(find_new_rows(tx, EVENT_SESSIONS, valid), "delta")
        )
        if delta.isEmpty():
            return
        affected_sequences = delta.groupBy(*SEQUENCE_KEYS).agg(
            F.min("created_at").alias("first_new")
        )
        affected_sequences = materialize(affected_sequences, "touched")
        users = affected_sequences.withColumnRenamed("user_key", "anonymous_id")
        history = read_affected_partitions(tx, EVENT_SESSIONS, users, event_date=None)
        sessions = _find_affected_sessions(history, affected_sequences, rules)
        stale_sessions = sessions.where("NOT is_settled")
        initial_state = (
            sessions.where("is_settled")
            .groupBy(*SEQUENCE_KEYS)
            .agg(
                F.max("session_end").alias("created_at"),
                F.max("running_ride_count").alias("running_ride_count"),
                F.max("sess_count").alias("sess_count"),
            )
        )

        spans = stale_sessions.select("user_key", "session_start", "session_end").union(
            delta.select("user_key", "created_at", "created_at")
        )
        partition_filter = tx.definition(EVENT_SESSIONS).partitions_of(
            spans.withColumnRenamed("user_key", "anonymous_id"),
            event_date=F.explode(days_between("session_start", "session_end")),
        )

        to_relabel, unchanged = _split_events(
            history.where(partition_filter), stale_sessions
        )
        to_relabel = to_relabel.select(*EVENT_COLUMNS).union(
            delta.select(*EVENT_COLUMNS)
        )
        relabelled = label_events_incrementally(
            to_relabel, materialize(initial_state, "settled"), rules
        )
        tx.overwrite(
            EVENT_SESSIONS, unchanged.unionByName(relabelled), partition_filter
        )


def _split_events(
    labelled_events: DataFrame, sessions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split events into those belonging to ``sessions`` (materialized) and the rest.

    If ``sessions`` is too large to broadcast, a Bloom filter keeps almost all unmatched events out
    of the join.
    """
    stored = with_keys(labelled_events)
    columns = EVENT_SESSIONS.columns
    if fits_broadcast(sessions):
        matched = semi_join(stored, sessions, SESSION_KEY).select(*columns)
        unmatched = anti_join(stored, sessions, SESSION_KEY).select(*columns)
        return materialize(matched, "unsettled-events"), unmatched
    candidates, unmatched = split_by_bloom_filter(stored, sessions, SESSION_KEY)
    session_keys = sessions.select(*SESSION_KEY, F.lit(True).alias("is_inside"))
    hot_keys = find_hot_keys_from_counts(sessions, SESSION_KEY, "events")
    joined = lookup_join(candidates, session_keys, SESSION_KEY, "left", heavy=hot_keys)
    joined = materialize(joined.select(*columns, "is_inside"), "unsettled-events")
    false_positives = joined.where(F.isnull("is_inside")).select(*columns)
    return joined.where("is_inside").select(*columns), unmatched.select(*columns).union(
        false_positives
    )


def _find_affected_sessions(
    labelled_events: DataFrame, affected_sequences: DataFrame, rules: SessionRules
) -> DataFrame:
    """Return the stored sessions of the affected sequences.

    ``is_settled`` marks sessions that end at least one session gap before ``first_new`` and so
    cannot change.

    A skewed join would scan the events twice, so in that case they are aggregated to sessions first.
    Sessions are at least one gap apart, so even the largest sequence is then no longer a hot key.
    """
    events = with_keys(labelled_events)
    aggregates = (
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        F.max("running_ride_count").alias("running_ride_count"),
        F.count("*").alias("events"),
    )
    hot_keys = (
        []
        if fits_broadcast(affected_sequences)
        else find_hot_keys(events, SEQUENCE_KEYS)
    )
    if any(key.is_crowded for key in hot_keys):
        sessions = events.groupBy(*SESSION_KEY).agg(*aggregates)
        sessions = lookup_join(
            sessions, affected_sequences, SEQUENCE_KEYS, "inner", heavy=[]
        )
    else:
        events = lookup_join(
            events, affected_sequences, SEQUENCE_KEYS, "inner", heavy=hot_keys
        )
        sessions = events.groupBy(*SESSION_KEY, "first_new").agg(*aggregates)
    is_settled = micros_between("session_end", "first_new") >= rules.gap_us
    return materialize(
        sessions.withColumn("is_settled", is_settled), "touched-sessions"
    )
