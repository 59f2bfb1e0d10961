"""Load app events into a warehouse folder, and analyse, model and look after them there."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.analytics.sessions import sort_by_user_and_time
from kickstand.loads import upkeep
from kickstand.models import jobs as models
from kickstand.plans.console import SqlConsole, StatementError
from kickstand.plans.reports import REPORTS
from kickstand.plans.runner import run_steps
from kickstand.plans.steps import BUILTIN_PLANS, ReportStep, read_plan
from kickstand.runtime import build_session, scratch_scope
from kickstand.schema import EVENT_COLUMNS, EVENT_SCHEMA
from kickstand.sources.feeds import EVENT_CSV
from kickstand.sources.inputs import INPUT_SCHEMAS
from kickstand.sources.typed_rows import TypedRows
from kickstand.storage.csv_export import export_csv
from kickstand.storage.merge import compact
from kickstand.storage.table import Table
from kickstand.storage.tables import EVENTS
from kickstand.storage.warehouse import Warehouse
from kickstand.streaming import counters, loads, rides, sessions

# Jobs over Parquet files of events that need no further checks.
EVENT_STREAMS = {
    "live_sessions": sessions.live_sessions_job,
    "closed_sessions": sessions.closed_sessions_job,
    "live_rides": rides.live_rides_job,
    "abandoned_openings": rides.abandoned_openings_job,
    "zone_activity": counters.zone_activity_job,
    "device_state": counters.device_state_job,
}
STREAMS = {
    "csv_ingest": loads.text_ingest_job,
    "delta_load": loads.delta_load_job,
    **EVENT_STREAMS,
}
TRAINERS = {
    models.BOOKING_MODEL: models.train_booking_model,
    models.RIDE_MODEL: models.train_ride_model,
    models.SEGMENT_MODEL: models.train_segment_model,
}
SCORERS = {
    models.BOOKING_MODEL: models.score_sessions,
    models.RIDE_MODEL: models.score_rides,
    models.SEGMENT_MODEL: models.score_users,
}

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(
        filename=options.log_file, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("kickstand").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        return options.command(Warehouse(spark, options.warehouse), options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kickstand", description=__doc__)
    parser.add_argument("warehouse", help="the folder of the tables")
    parser.add_argument(
        "--log-file", help="append the log to this file, not to the terminal"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable, jobs: Mapping[str, Callable] | None = None
    ) -> argparse.ArgumentParser:
        """A command named after its function. Its help lists the jobs that it can choose from."""
        command = commands.add_parser(
            run.__name__,
            help=_docstring_summary(run),
            description=_docstring_summary(run),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(command=run)
        if jobs:
            command.add_argument(
                "name", choices=jobs, metavar="NAME", help="one of those below"
            )
            command.epilog = "\n".join(
                f"{name}\n    {_docstring_summary(jobs[name])}" for name in jobs
            )
        return command

    command = add(load)
    command.add_argument(
        "plan", help=f"a JSON file of steps, or one of {list(BUILTIN_PLANS)}"
    )
    command.add_argument(
        "variables", nargs="*", metavar="NAME=VALUE", help="values for the plan"
    )
    command.add_argument("--stop-on-failure", action="store_true")

    command = add(report, REPORTS)
    command.add_argument(
        "--gap-minutes", type=int, help="for reports that cut sessions"
    )
    command.add_argument(
        "--show", type=int, metavar="ROWS", help="print the first rows, in order"
    )

    command = add(stream, STREAMS)
    command.add_argument("landing_dir", help="the folder in which new files appear")
    command.add_argument(
        "--every", help="such as '1 minute'; if left out, stop when all is read"
    )

    command = add(train, TRAINERS)
    command.add_argument(
        "cutoff", type=datetime.fromisoformat, help="learn from before this time"
    )

    add(score, SCORERS)

    command = add(sql)
    command.add_argument(
        "statement", nargs="?", help="if left out, queries ending in ';' are read"
    )
    command.add_argument(
        "--max-rows", type=int, default=50, help="the rows to print per query"
    )

    command = add(export)
    command.add_argument("table")
    command.add_argument("export_dir", help="gets a folder named after the table")
    command.add_argument(
        "--ordered", action="store_true", help="sort the rows across the files"
    )

    command = add(erase)
    command.add_argument(
        "requests", help="a Parquet table of request_id, anonymous_id and kind"
    )
    command.add_argument("--table", default=EVENTS.name, help="any table of events")

    command = add(tidy)
    command.add_argument(
        "--max-writes", type=int, default=8, help="the most a partition may have"
    )
    return parser


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def load(warehouse: Warehouse, options: Options) -> int:
    """Run a plan of dataset, script and report steps."""
    variables = dict(variable.split("=", 1) for variable in options.variables)
    steps = read_plan(BUILTIN_PLANS.get(options.plan, options.plan), **variables)
    run_log = run_steps(warehouse, steps, options.stop_on_failure)
    run_log.drop("run_id", "started_utc").orderBy("step_no").show(
        len(steps), truncate=60
    )
    return 0 if run_log.where(F.col("status") == "failed").isEmpty() else 1


def report(warehouse: Warehouse, options: Options) -> None:
    """Compute a report from the event table, and store it as a table of that name."""
    rules = (
        None if options.gap_minutes is None else {"gap_minutes": options.gap_minutes}
    )
    ReportStep(options.name, report=options.name, target=options.name, rules=rules).run(
        warehouse
    )
    rows = warehouse.read(options.name)
    print(f"{options.name}: {rows.count()} rows")
    if options.show:
        _sort_for_display(rows).show(options.show, truncate=False)


def stream(warehouse: Warehouse, options: Options) -> None:
    """Start or resume a streaming job. All but csv_ingest read Parquet files of events."""
    spark = warehouse.spark
    if options.name == "csv_ingest":
        job = loads.text_ingest_job(EVENT_CSV)
        rows = loads.watch_text_files(spark, options.landing_dir)
    else:
        job = STREAMS[options.name]()
        rows = spark.readStream.schema(EVENT_SCHEMA).parquet(options.landing_dir)
        if options.name not in EVENT_STREAMS:
            rows = TypedRows().parse_rows(rows)
    trigger = {"processingTime": options.every} if options.every else {}
    job.start(rows, warehouse, **trigger).awaitTermination()


def train(warehouse: Warehouse, options: Options) -> None:
    """Train a model on the event table, and store it in place of the one before."""
    TRAINERS[options.name](warehouse, _read_events(warehouse), options.cutoff)


def score(warehouse: Warehouse, options: Options) -> None:
    """Apply a stored model to the event table, and store the result as NAME_scores."""
    scores = SCORERS[options.name](warehouse, _read_events(warehouse))
    name = f"{options.name}_scores"
    with warehouse.transaction() as tx:
        tx.overwrite(Table.like(name, scores), scores)
    print(f"{name}: {warehouse.read(name).count()} rows")


def sql(warehouse: Warehouse, options: Options) -> int:
    """Answer SQL queries over the tables."""
    snapshot = warehouse.snapshot()
    console = SqlConsole(
        warehouse.spark, {name: snapshot.read(name) for name in snapshot.tables}
    )
    status = 0
    for statement in (
        [options.statement] if options.statement else _split_statements(sys.stdin)
    ):
        try:
            console.show(statement, options.max_rows)
        except StatementError as error:
            status = 1
            if options.log_file:
                print(error, file=sys.stderr)
    return status


def export(warehouse: Warehouse, options: Options) -> None:
    """Write a table as CSV files, and print their folder."""
    snapshot = warehouse.snapshot()
    rows = snapshot.read(options.table).select(
        *snapshot.definition(options.table).columns
    )
    rows = _sort_for_display(rows) if options.ordered else rows
    print(export_csv(rows, options.export_dir, options.table))


def erase(warehouse: Warehouse, options: Options) -> None:
    """Take the events of all users who asked for erasure out of a table."""
    requests = warehouse.spark.read.schema(INPUT_SCHEMAS["user_requests"]).parquet(
        options.requests
    )
    table = warehouse.snapshot().definition(options.table)
    erased = upkeep.erase_events(
        warehouse, upkeep.requested_users(requests, "erase"), table
    )
    print(
        f"{table.name}: {erased} rows erased; tidy lists the old files that still hold them"
    )


def tidy(warehouse: Warehouse, options: Options) -> None:
    """Compact all tables, and list the folders that no table uses any more."""
    for name in warehouse.snapshot().tables:
        compact(warehouse, name, options.max_writes)
    for folder in warehouse.unused_folders():
        print(folder)


def _read_events(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(EVENTS.name).select(*EVENT_COLUMNS)


def _sort_for_display(rows: DataFrame) -> DataFrame:
    """Events go by user and time, and other rows by their columns from the left."""
    if {"anonymous_id", "created_at"} <= set(rows.columns):
        return sort_by_user_and_time(rows)
    return rows.orderBy(*(F.asc_nulls_last(f"`{name}`") for name in rows.columns))


def _split_statements(lines: Iterable[str]) -> Iterator[str]:
    """Gather lines into statements. A line that ends in a semicolon ends one."""
    statement = ""
    for line in lines:
        statement += line
        if statement.rstrip().endswith(";"):
            yield statement
            statement = ""
    if statement.strip():
        yield statement
