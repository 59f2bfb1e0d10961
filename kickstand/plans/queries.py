"""Entry points that run the built-in load plans and a sample ad-hoc query on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.plans.console import SqlConsole
from kickstand.plans.runner import run_steps
from kickstand.plans.steps import BUILTIN_PLANS, STANDARD_PLAN, read_plan
from kickstand.runtime import scratch_folder
from kickstand.sources.inputs import input_path, read_events
from kickstand.storage.csv_export import export_csv
from kickstand.storage.scratch import scratch_warehouse
from kickstand.storage.tables import EVENTS

# Portable SQL that also runs on other engines.
EVENTS_BY_ZONE_AND_NAME = """
SELECT business_zoned, event_name, count(*) AS events, count(DISTINCT lower(anonymous_id)) AS users,
    min(created_at) AS first_at, max(created_at) AS last_at
FROM mobile_events
GROUP BY business_zoned, event_name"""


def run_load_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard plan and return its run log.

    The plan creates the event table, loads five feeds and backfills row hashes.
    """
    steps = read_plan(
        STANDARD_PLAN, data_dir=data_dir, export_dir=scratch_folder(spark, "exports")
    )
    run_log = run_steps(scratch_warehouse(spark), steps)
    _require_steps_done(run_log)
    return run_log.select("step_no", "step_name", "rows_added", "table_rows")


def run_sql_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a validated, deduplicated event table from the history and exports using SQL scripts.

    The script that appends unvalidated exports is allowed to fail; the next loads the valid rows.
    """
    history_path, batches_path = (
        input_path(data_dir, name) for name in ("mobile_events", "event_batches")
    )
    steps = read_plan(
        BUILTIN_PLANS["scripts"], history=history_path, delivered=batches_path
    )
    _require_steps_done(
        run_steps(scratch_warehouse(spark), steps).where("step_name != 'append_all'")
    )
    return spark.table(EVENTS.name).select(*EVENTS.columns)


def restore_from_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the event table with row hashes from its CSV export, quarantining invalid records."""
    export_dir = scratch_folder(spark, "exports")
    warehouse = scratch_warehouse(spark)
    export_path = export_csv(read_events(spark, data_dir), export_dir, EVENTS.name)
    _require_steps_done(
        run_steps(warehouse, read_plan(BUILTIN_PLANS["restore"], edition=export_path))
    )
    return warehouse.read(EVENTS).select(*EVENTS.columns)


def _require_steps_done(run_log: DataFrame) -> None:
    if (
        unfinished := run_log.where(F.col("status") != "done")
        .orderBy("step_no")
        .first()
    ):
        raise RuntimeError(
            f"step {unfinished.step_name} {unfinished.status}: {unfinished.message}"
        )


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = EVENTS_BY_ZONE_AND_NAME
) -> DataFrame:
    """Run a SQL query over ``mobile_events``. The default reports usage by city and event."""
    return SqlConsole(spark, {"mobile_events": read_events(spark, data_dir)}).query(
        statement
    )
