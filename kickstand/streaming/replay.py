"""Replay stored rows through a streaming job for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.runtime import scratch_folder
from kickstand.storage.files import SharedFolder
from kickstand.storage.warehouse import Warehouse
from kickstand.streaming.job import StreamJob


def part_number(df: DataFrame, column: str, num_parts: int) -> Column:
    """Return a zero-based range partition index from approximate quantiles of a non-null column."""
    fractions = [part / num_parts for part in range(1, num_parts + 1)]
    quantiles = df.agg(F.percentile_approx(column, fractions, 100)).first()[0] or []
    data_type = df.schema[column].dataType
    exceeds_bounds = (
        F.col(column) > F.lit(str(bound)).cast(data_type) for bound in quantiles[:-1]
    )
    return sum((condition.cast("int") for condition in exceeds_bounds), F.lit(0))


def replay(
    job: StreamJob,
    warehouse: Warehouse,
    df: DataFrame,
    order_by: str = "received_at",
    num_batches: int = 3,
    parse: Callable[[DataFrame], DataFrame] = lambda stream: stream,
) -> None:
    """Replay all rows unchanged in ordered batches, restarting the job for each batch.

    All batches are staged in a single write, in directories that the stream does not watch. Each
    directory is then renamed to make it visible to the stream.
    """
    spark = warehouse.spark
    folder = SharedFolder(spark, scratch_folder(spark, "landing"))
    batched_df = df.withColumn("waiting", part_number(df, order_by, num_batches))
    batched_df.write.partitionBy("waiting").parquet(folder.root)
    for batch_index in range(num_batches):
        if folder.exists(f"waiting={batch_index}"):
            folder.move(f"waiting={batch_index}", f"landed-{batch_index}")
            stream = spark.readStream.schema(df.schema).parquet(
                f"{folder.root}/landed-*"
            )
            job.start(parse(stream), warehouse).awaitTermination()
