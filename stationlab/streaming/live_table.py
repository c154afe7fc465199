"""A streaming DataFrame paired with the versioned table it updates through ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stationlab.sources.revisions import VersionedTable


@dataclass(frozen=True)
class LiveTable:
    """Updates ``table`` by calling ``apply_batch`` on each micro-batch of ``stream``.

    All recovery state is stored in ``folder``. On restart, Spark replays the unfinished batch with
    the same batch ID. Writes are idempotent because tables skip revisions already committed.
    """

    stream: DataFrame
    folder: str
    table: VersionedTable
    apply_batch: Callable[[DataFrame, int], None]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query with a Spark trigger, such as ``processingTime="1 minute"``."""
        return (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.apply_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the table's contents."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.table.read()


def create_result_table(
    stream: DataFrame, folder: str, keys: Sequence[str] = ()
) -> VersionedTable:
    """Return the job's output table at ``folder/result``."""
    return VersionedTable(stream.sparkSession, f"{folder}/result", keys)


def publish_aggregate(
    aggregated_df: DataFrame, keys: Sequence[str], folder: str
) -> LiveTable:
    """Publish a streaming aggregation. Each batch writes only the groups that it changed."""
    table = create_result_table(aggregated_df, folder, keys)
    return LiveTable(aggregated_df, folder, table, partial(store_changes, table))


def store_changes(table: VersionedTable, changed: DataFrame, batch: int) -> None:
    """Upsert the groups of a streaming aggregation that a batch changed."""
    if table.has(batch):
        # Spark commits aggregation state only if the batch is fully consumed, even on a replay.
        changed.write.format("noop").mode("append").save()
    else:
        table.upsert(changed, batch)
