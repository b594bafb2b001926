"""Shared streaming job runner that makes one idempotent table commit per micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orthant.sources.versioned import AppendTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming source, its target table, and the function that computes each commit.

    ``update`` receives a micro-batch and its commit label. After a restart Spark replays a batch
    with the same batch ID, and the table skips labels it has already committed, which gives
    exactly-once semantics. State is kept in tables rather than a state store, so late rows are
    never dropped and a hot key is not confined to a single task.
    """

    source: DataFrame
    table: AppendTable
    update: Callable[[DataFrame, str], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed on to ``DataStreamWriter.trigger``."""
        writer = self.source.writeStream.foreachBatch(self.process)
        writer = writer.option("checkpointLocation", f"{self.table.path}/_progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the table contents."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process and commit a micro-batch, skipping it if it is already committed."""
        label = f"batch-{batch_id}"
        self.table.commit(label, lambda: self.update(batch, label))
