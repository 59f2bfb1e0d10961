"""Run plan steps sequentially and record each result in the run log."""

import logging
import time
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.plans.steps import STEP_KINDS, build_from_config
from kickstand.runtime import scratch_scope, create_small_df
from kickstand.storage.table import Table
from kickstand.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

RUN_LOG = Table(
    "run_log",
    "run_id string, step_no int, step_name string, started_utc timestamp_ntz, status string, "
    "rows_added bigint, table_rows bigint, message string, seconds double",
)


class StepResult(NamedTuple):
    """A step's final status, the net rows added to its target, and the target's new row count."""

    status: str
    rows_added: int = 0
    table_rows: int | None = None
    message: str | None = None


def run_steps(
    warehouse: Warehouse, steps: Sequence[Mapping], stop_on_failure: bool = False
) -> DataFrame:
    """Run the configured steps and return the log entries for this run.

    A step's status is 'done', 'failed' (no changes made) or 'skipped' (unknown kind). Later steps
    still run after a failure unless ``stop_on_failure`` is set, so one broken feed does not block
    the others. Each step is logged as soon as it finishes.
    """
    run_id, row_counts = uuid.uuid4().hex, {}
    for step_no, config in enumerate(steps, start=1):
        name = config.get("name", f"step {step_no}")
        started_utc = datetime.now(UTC).replace(tzinfo=None)
        timer_start = time.monotonic()
        result = _run_step(warehouse, {**config, "name": name}, row_counts)
        entry = (
            run_id,
            step_no,
            name,
            started_utc,
            *result,
            round(time.monotonic() - timer_start, 3),
        )
        with warehouse.transaction() as tx:
            tx.append(
                RUN_LOG, create_small_df(warehouse.spark, [entry], RUN_LOG.schema)
            )
        if result.status == "failed" and stop_on_failure:
            break
    return warehouse.read(RUN_LOG).where(F.col("run_id") == run_id)


def _run_step(
    warehouse: Warehouse, config: Mapping, row_counts: dict[str, int]
) -> StepResult:
    """Run one step and update the ``row_counts`` cache so the next step can skip a recount."""
    name = config["name"]
    if config.get("kind") not in STEP_KINDS:
        message = f"unknown kind of step: {config.get('kind')!r}"
        logger.warning("%s skipped, %s", name, message)
        return StepResult("skipped", message=message)

    target = config.get("target")
    count_before = (
        row_counts[target] if target in row_counts else _count_rows(warehouse, target)
    )
    try:
        with scratch_scope(warehouse.spark):
            report = build_from_config(STEP_KINDS, config).run(warehouse)
    except Exception as error:
        logger.exception("%s failed", name)
        return StepResult("failed", message=f"{type(error).__name__}: {error}")
    logger.info("%s done", name)
    # Invalidate all cached counts, since a step may write to tables other than its target.
    row_counts.clear()
    if target is None:
        return StepResult("done")
    row_counts[target] = (
        count_before + report.rows_added if report else _count_rows(warehouse, target)
    )
    return StepResult("done", row_counts[target] - count_before, row_counts[target])


def _count_rows(warehouse: Warehouse, table: str | None) -> int:
    snapshot = warehouse.snapshot()
    return snapshot.read(table).count() if table in snapshot.tables else 0
