"""Helpers for inspecting user SQL with Spark's parser before executing it."""

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession


def is_read_only(spark: SparkSession, statement: str) -> bool:
    """Return whether a statement is a query, SHOW, DESCRIBE or EXPLAIN. Raises on invalid SQL."""
    if (
        parse_statement(spark, statement)
        .nodeName()
        .startswith(("Show", "Describe", "Explain"))
    ):
        return True
    # The grammar only accepts a query as the body of a view.
    return _can_parse(spark, f"CREATE TEMPORARY VIEW answer AS {statement}")


def split_script(spark: SparkSession, script: str) -> list[str]:
    """Split a script into statements. The final semicolon is optional. Raises on invalid SQL."""
    block = f"BEGIN {script}\nEND"
    body = parse_statement(
        spark, block if _can_parse(spark, block) else f"BEGIN {script}\n; END"
    )
    if not body.handlers().isEmpty():
        raise ValueError("a handler needs a BEGIN ... END of its own")
    return [_get_statement_text(statement) for statement in items(body.collection())]


def _get_statement_text(statement) -> str:
    origin = statement.origin()
    text = origin.sqlText().get()[
        origin.startIndex().get() : origin.stopIndex().get() + 1
    ]
    return text if statement.nodeName() == "SingleStatement" else f"BEGIN {text}; END"


def query_to_dataframe(spark: SparkSession, query_plan) -> DataFrame:
    """Create a DataFrame from the logical plan of a query within a parsed statement."""
    jvm_dataset = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(jvm_dataset.ofRows(spark._jsparkSession, query_plan), spark)


def items(scala_seq) -> list:
    """Convert a Scala ``Seq`` from a parsed statement to a Python list."""
    return [scala_seq.apply(index) for index in range(scala_seq.size())]


def parse_statement(spark: SparkSession, sql: str):
    """Parse one SQL statement into an unresolved logical plan."""
    return spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)


def _can_parse(spark: SparkSession, sql: str) -> bool:
    try:
        parse_statement(spark, sql)
    except ParseException:
        return False
    return True
