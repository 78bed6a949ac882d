"""Checkpoint and trigger configuration for streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mirsad.sources.files import Location
from mirsad.sources.scratch import scratch_scope


@dataclass(frozen=True)
class StreamCheckpoint:
    """The checkpoint location a streaming query resumes from, and its trigger interval.

    With an ``interval`` such as ``"1 minute"``, the query keeps running. Without one, it processes all
    available data and stops, which suits scheduled jobs.
    """

    checkpoint: Location
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint.path)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its ID to ``process_batch``. A restart may replay one batch."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, batch_id)

        return self.start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(
                process_with_cleanup
            )
        )
