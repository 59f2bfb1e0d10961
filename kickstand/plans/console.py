"""Read-only console for ad-hoc SQL queries over named tables."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from kickstand.functions.row_hash import register_row_hash
from kickstand.plans.statements import is_read_only

logger = logging.getLogger(__name__)


class StatementError(Exception):
    """Raised when a statement fails or is rejected. The console remains usable."""


class SqlConsole:
    """Runs Spark SQL queries over DataFrames registered as named temporary views."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
        self._spark = spark
        self._tables = tables
        register_row_hash(spark)

    def query(self, statement: str) -> DataFrame:
        """Return a query's result with its column names intact. Statements must be read-only."""
        for name, df in self._tables.items():
            df.createOrReplaceTempView(name)
        with _wrap_statement_errors(statement):
            if not is_read_only(self._spark, statement):
                raise PermissionError(
                    "the console answers queries, and changes nothing"
                )
            return self._spark.sql(statement)

    def show(self, statement: str, max_rows: int = 50) -> None:
        """Print up to ``max_rows`` rows of a query's result as a table."""
        df = self.query(statement)
        with _wrap_statement_errors(statement):
            df.show(max_rows, truncate=False)


@contextmanager
def _wrap_statement_errors(statement: str) -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError, PermissionError) as error:
        logger.error("cannot answer %r: %s", statement, error)
        raise StatementError(str(error)) from error
