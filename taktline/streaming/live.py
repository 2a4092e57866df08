"""A stored table maintained by a streaming query."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from taktline import folders
from taktline.sources.stored import StoredTable


@dataclass(frozen=True)
class StreamingTable:
    """A sink where ``apply`` writes each micro-batch of ``updates`` to ``table``, using the batch ID as the version.

    On restart, Spark replays the unfinished batch with the same ID. The table skips versions it has already
    committed, so no rows are lost or duplicated.
    """

    table: StoredTable
    updates: DataFrame
    apply: Callable[[DataFrame, int], None]
    shown: Sequence[str] = ()

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` by default."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.updates.writeStream.outputMode("update")
            .option("checkpointLocation", folders.join(self.table.path, "_stream"))
            .trigger(**trigger)
            .foreachBatch(self._take)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the table's ``shown`` columns (default: all)."""
        self.start().awaitTermination()
        return self.table.read().select(*(self.shown or self.table.schema))

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.version() == batch_id:
            # The table skips an already committed batch, but Spark only advances its state if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        self.apply(batch_df, batch_id)
