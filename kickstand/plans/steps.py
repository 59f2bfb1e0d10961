"""Load plan steps and their construction from configuration."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from string import Template

from kickstand.loads.delta import load_new_events, load_new_rows, upsert_latest
from kickstand.loads.ingest import (
    LoadReport,
    extract,
    load_deliveries,
    load_valid_records,
)
from kickstand.loads.session_tables import refresh_sessions
from kickstand.plans.reports import REPORTS
from kickstand.plans.scripts import run_script
from kickstand.rules import SessionRules
from kickstand.schema import EVENT_COLUMNS, EVENT_DECLARATION, EVENT_IDENTITY
from kickstand.sources.datasets import (
    CsvFiles,
    Dataset,
    LineTable,
    ParquetFiles,
    ResponseFiles,
    ResponseTable,
    TextFiles,
)
from kickstand.sources.json_formats import JsonDocuments, JsonRecords
from kickstand.sources.records import parse_column_names
from kickstand.sources.text_formats import Delimited, FixedWidth
from kickstand.sources.typed_rows import TypedRows
from kickstand.storage.table import Table
from kickstand.storage.tables import EVENTS
from kickstand.storage.warehouse import Transaction, Warehouse

STANDARD_PLAN = Path(__file__).with_name("event_load.json")
BUILTIN_PLANS = {
    "feeds": STANDARD_PLAN,
    "csv": STANDARD_PLAN.with_name("csv_load.json"),
    "restore": STANDARD_PLAN.with_name("restore_load.json"),
    "scripts": STANDARD_PLAN.with_name("script_load.json"),
}

SOURCE_KINDS = {
    "text_files": TextFiles,
    "csv_files": CsvFiles,
    "line_table": LineTable,
    "response_files": ResponseFiles,
    "response_table": ResponseTable,
    "parquet_files": ParquetFiles,
}
FORMAT_KINDS = {
    "delimited": Delimited,
    "fixed_width": FixedWidth,
    "json_records": JsonRecords,
    "json_documents": JsonDocuments,
    "typed_rows": TypedRows,
}
WRITE_MODES = ("append", "overwrite", "overwrite_partitions")


@dataclass(frozen=True)
class DatasetStep:
    """Load a dataset into the target table, creating the table if it does not exist.

    ``mode`` selects which records are loaded. All but the first two modes apply only to events.

    ``whole_deliveries``       append each new delivery whose records are all valid
    ``valid_records``          append the valid records of each new delivery
    ``new_rows``               append valid records whose hash is not in the table
    ``new_rows_and_sessions``  same as ``new_rows``, and also refresh the session table
    ``new_events``             append one record per ``identity`` that is not in the table
    ``latest_events``          upsert: insert new events and replace older versions of resent ones
    """

    name: str
    sources: Sequence[Mapping]
    format: Mapping
    target: str
    drop_columns: Sequence[str] = ()
    csv_copy_dir: str | None = None
    mode: str = "whole_deliveries"
    retry_refused: bool = False
    load_changed: bool = False
    identity: Sequence[str] = EVENT_IDENTITY
    description: str = ""

    @property
    def dataset(self) -> Dataset:
        sources = tuple(
            build_from_config(SOURCE_KINDS, source) for source in self.sources
        )
        data_format = build_from_config(
            FORMAT_KINDS, {**self.format, "drop_columns": self.drop_columns}
        )
        return Dataset(self.name, sources, data_format, self.csv_copy_dir)

    @property
    def table(self) -> Table:
        """The target table definition.

        Event tables, including those with extra columns, get a hash column and daily partitions.
        Other tables use the declared schema as is.
        """
        columns = self.dataset.format.columns
        if EVENT_DECLARATION in columns and "col_hash" not in parse_column_names(
            columns
        ):
            return Table(
                self.target, f"{columns}, col_hash string", EVENTS.partition_by
            )
        return Table(self.target, columns)

    def run(self, warehouse: Warehouse) -> LoadReport | None:
        """Run the load. Return a report if the mode counts appended rows, otherwise None."""
        spark = warehouse.spark
        dataset = self.dataset
        table = self.table
        reload_options = {
            "retry_refused": self.retry_refused,
            "load_changed": self.load_changed,
        }
        match self.mode:
            case "whole_deliveries":
                return load_deliveries(warehouse, dataset, table, **reload_options)
            case "valid_records":
                return load_valid_records(warehouse, dataset, table, **reload_options)
            case "new_rows":
                load_new_rows(warehouse, extract(spark, dataset), table)
            case "new_rows_and_sessions":
                refresh_sessions(warehouse, extract(spark, dataset), events=table)
            case "new_events":
                load_new_events(
                    warehouse, extract(spark, dataset), self.identity, table
                )
            case "latest_events":
                upsert_latest(warehouse, extract(spark, dataset), table)
            case _:
                raise ValueError(f"{self.mode!r} is not a way to load a dataset")
        return None


@dataclass(frozen=True)
class ScriptStep:
    """Run Spark SQL from a ``script`` file or inline ``sql`` using ``run_script``.

    ``inputs`` maps temporary view names to Parquet paths outside the warehouse. Besides writing to
    tables by name, a script may define a temporary view, named in ``view``, which is written to the
    target according to ``mode``: append, overwrite or dynamic partition overwrite. A missing target
    is created with the view's schema and partitioned by ``partition_by`` (see ``Table``).
    """

    name: str
    script: str | None = None
    sql: str | None = None
    inputs: Mapping[str, str] = field(default_factory=dict)
    target: str | None = None
    view: str | None = None
    mode: str = "append"
    partition_by: Mapping[str, str] = field(default_factory=dict)
    description: str = ""

    def __post_init__(self) -> None:
        if (self.script is None) == (self.sql is None):
            raise ValueError("give either a script file or sql")
        if self.mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}, not {self.mode!r}")
        if self.view and not self.target:
            raise ValueError("a view needs a target")

    def run(self, warehouse: Warehouse) -> None:
        script = (
            Path(self.script).read_text(encoding="utf-8") if self.script else self.sql
        )
        for name, path in self.inputs.items():
            warehouse.spark.read.parquet(path).createOrReplaceTempView(name)
        with _transaction_with_refresh(warehouse) as tx:
            run_script(tx, script)
            if self.view:
                self._store_view(tx)

    def _store_view(self, tx: Transaction) -> None:
        view_df = tx.spark.table(self.view)
        table = tx.create(
            Table.like(self.target, view_df, partition_by=self.partition_by)
        )
        if self.mode == "append":
            tx.append(table, view_df)
        elif self.mode == "overwrite":
            tx.overwrite(table, view_df)
        elif not view_df.isEmpty():
            tx.overwrite(table, view_df, table.partitions_of(view_df))


@contextmanager
def _transaction_with_refresh(warehouse: Warehouse) -> Iterator[Transaction]:
    """Open a transaction, then reset table views to the committed snapshot, even on failure."""
    tables = {}
    try:
        with warehouse.transaction() as tx:
            tables = tx.tables
            yield tx
    finally:
        for name in tables:
            warehouse.spark.catalog.dropTempView(name)
        warehouse.snapshot().register()


@dataclass(frozen=True)
class ReportStep:
    """Overwrite the target table with one of ``REPORTS``. ``rules`` configures ``SessionRules``."""

    name: str
    report: str
    target: str
    events: str = EVENTS.name
    rules: Mapping | None = None
    description: str = ""

    def __post_init__(self) -> None:
        if self.report not in REPORTS:
            raise ValueError(
                f"report must be one of {sorted(REPORTS)}, not {self.report!r}"
            )

    def run(self, warehouse: Warehouse) -> None:
        options = {"rules": SessionRules(**self.rules)} if self.rules else {}
        with warehouse.transaction() as tx:
            report_df = REPORTS[self.report](
                tx.read(self.events).select(*EVENT_COLUMNS), **options
            )
            tx.overwrite(Table.like(self.target, report_df), report_df)


STEP_KINDS = {"dataset": DatasetStep, "script": ScriptStep, "report": ReportStep}


def build_from_config(registry: Mapping[str, type], config: Mapping):
    """Instantiate the class registered for ``kind``, passing the other config keys as arguments."""
    kwargs = dict(config)
    kind = kwargs.pop("kind", None)
    if kind not in registry:
        raise ValueError(f"kind must be one of {sorted(registry)}, not {kind!r}")
    return registry[kind](**kwargs)


def read_plan(path: str | Path, **variables: str) -> list[dict]:
    """Read steps from a JSON plan, substituting ``${name}``. ``${plan_dir}`` is its directory."""
    path = Path(path)
    substitutions = {"plan_dir": str(path.resolve().parent), **variables}
    escaped = {name: json.dumps(value)[1:-1] for name, value in substitutions.items()}
    return json.loads(Template(path.read_text(encoding="utf-8")).substitute(escaped))[
        "steps"
    ]
