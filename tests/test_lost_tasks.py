"""Tests for jobs whose tasks fail partway through and are retried, as happens on executor loss."""

import pytest
from pyspark import TaskContext

from kickstand.analytics.duckdb_sql import SESSIONS_SIMPLE
from kickstand.analytics.sessions import label_events
from kickstand.loads.upkeep import KEYED_EVENTS, store_with_uuids
from kickstand.sources.inputs import read_events
from tests.helpers import assert_matches_sql


@pytest.fixture
def shaky_events(spark, odd_dir, set_conf):
    """Return the edge-case events. Each task reading them fails its first attempt after 100 rows."""
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 100)

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure that the test has made up")

    events_df = read_events(spark, odd_dir)
    return events_df.mapInArrow(fail_first_attempt, events_df.schema)


def test_retries_preserve_labels_for_keys_sliced_by_time_and_rank(
    shaky_events, odd_dir, slice_early
):
    assert_matches_sql(label_events(shaky_events), odd_dir, SESSIONS_SIMPLE)
