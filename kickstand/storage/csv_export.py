"""CSV exports that round-trip losslessly.

A dataset's directory holds numbered versions, and the latest complete one is the current export. A
new export therefore replaces the previous one atomically, and a failed export leaves it intact.
"""

from pyspark.sql import DataFrame, SparkSession

from kickstand.storage.files import SharedFolder

# RFC 4180: quotes are escaped by doubling; backslashes and surrounding whitespace are literal.
_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_VERSION_PREFIX = "edition-"

# A multiline CSV file is not splittable and is read by a single task, so its size must not grow
# with the table. The export rolls over to a new file after this many records.
MAX_RECORDS_PER_FILE = 100_000


def export_csv(df: DataFrame, export_dir: str, dataset: str) -> str:
    """Write a new version of the dataset's export, with a header per file, and return its path."""
    folder = SharedFolder(df.sparkSession, f"{export_dir}/{dataset}")
    versions = (
        int(name.removeprefix(_VERSION_PREFIX)) for name in _list_versions(folder)
    )
    path = f"{folder.root}/{_VERSION_PREFIX}{max(versions, default=0) + 1:06d}"
    df.write.options(**_OPTIONS, maxRecordsPerFile=MAX_RECORDS_PER_FILE).csv(path)
    return path


def read_export(
    spark: SparkSession, export_dir: str, dataset: str, schema: str
) -> DataFrame:
    """Read the latest complete export. Empty strings become null; other values are unchanged."""
    folder = SharedFolder(spark, f"{export_dir}/{dataset}")
    for version in reversed(_list_versions(folder)):
        if folder.exists(f"{version}/_SUCCESS"):
            reader = spark.read.schema(schema).options(
                **_OPTIONS, multiLine=True, mode="FAILFAST"
            )
            return reader.csv(f"{folder.root}/{version}")
    raise FileNotFoundError(f"{folder.root} holds no complete export")


def _list_versions(folder: SharedFolder) -> list[str]:
    return [name for name in folder.names_in() if name.startswith(_VERSION_PREFIX)]
