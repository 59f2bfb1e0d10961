"""Common streaming job runner with one idempotent transaction per micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kickstand.runtime import scratch_scope
from kickstand.storage.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies each micro-batch to warehouse tables exactly once.

    The batch ID is committed atomically with the batch's writes. If the job stops after that commit
    but before Spark checkpoints the batch, Spark replays it on restart and the job skips it.
    """

    name: str
    apply_batch: Callable[[Transaction, DataFrame], None]
    # Optional streaming aggregation to run first. Each batch then holds its new and updated rows.
    aggregate: Callable[[DataFrame], DataFrame] | None = None

    def start(
        self, stream: DataFrame, warehouse: Warehouse, **trigger
    ) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to Spark (default: ``availableNow``)."""
        output_df = self.aggregate(stream) if self.aggregate else stream
        return (
            output_df.writeStream.outputMode("update" if self.aggregate else "append")
            .option("checkpointLocation", f"{warehouse.root}/_streams/{self.name}")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(
                lambda batch_df, batch_id: self.commit(warehouse, batch_df, batch_id)
            )
            .start()
        )

    def commit(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch unless it has already been committed."""
        last_batch_key = f"{self.name}.last_batch"
        with scratch_scope(warehouse.spark), warehouse.transaction() as tx:
            if batch_id > tx.marks.get(last_batch_key, -1):
                self.apply_batch(tx, batch_df)
                tx.marks[last_batch_key] = batch_id
            elif self.aggregate:
                # Spark only commits aggregation state when the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
