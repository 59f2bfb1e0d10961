"""Spark session setup, the shared scratch directory and materialized intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    # Adaptive query execution sizes output files and mitigates join skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A small load still writes to many date partitions and should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Streaming micro-batches run the same plans. These two settings let them reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Inputs of at least this size per core are assumed to have enough row groups for all cores.
_BYTES_PER_CORE = 32 << 20

# Directories created by ``materialize`` within the innermost ``scratch_scope``.
_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("kickstand")
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Check Spark's file-based size estimate against the broadcast threshold. Runs no job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def repartition_small_input(df: DataFrame, min_bytes: int = 1) -> DataFrame:
    """Repartition a small input across cores before expensive work. Large inputs are not shuffled.

    A Parquet row group is read by a single task, however much text it contains. Fewer partitions
    are used if each would hold less than about ``min_bytes``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimated_bytes(df)
    if size_bytes >= num_cores * _BYTES_PER_CORE:
        return df
    return df.repartition(max(1, min(num_cores, size_bytes // min_bytes)))


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A path that nothing has used yet, under the cluster's ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/kickstand/{prefix}-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kickstand-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it survives executor loss.

    Unlike a checkpoint, Parquet allows column pruning downstream and gives Spark accurate size
    statistics for broadcast decisions. The directory is deleted when the enclosing
    ``scratch_scope`` exits, or on application exit if there is none.
    """
    scratch_dir = scratch_folder(df.sparkSession, prefix)
    df.write.parquet(scratch_dir)
    if (scratch_paths := _scoped_scratch_paths.get(None)) is not None:
        scratch_paths.append(scratch_dir)
    else:
        fs, path = hadoop_path(df.sparkSession, scratch_dir)
        fs.deleteOnExit(path)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the data that was materialized within this block.

    DataFrames that were built in the block must not be used after it, unless they read a table.
    """
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for fs, path in (
            hadoop_path(spark, scratch_dir) for scratch_dir in scratch_paths
        ):
            fs.delete(path, True)


def hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with exact size statistics from a few literal rows."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
