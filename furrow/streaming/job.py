"""Base class for the streaming jobs.

Exports arrive months late and none may be dropped, so no job uses a watermark. Unbounded state
is kept on disk, where it can grow beyond executor memory. Every write is labelled with its
batch ID, so a batch that Spark replays after a failure takes effect only once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from furrow.session import session_settings


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``.

    With a trigger ``interval`` such as ``"5 minutes"`` it runs until stopped. Without one it
    processes the available data and exits. Either way, a restart resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    @abstractmethod
    def process(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch to the tables. Must be idempotent, even after a partial failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result from the job's tables."""

    def _start(
        self,
        stream_df: DataFrame,
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start the query. ``settings`` apply only to this query, which copies the session config on start."""
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**self._trigger)
            .foreachBatch(
                lambda batch_df, batch_id: self.process(batch_df, f"batch-{batch_id}")
            )
        )
        with session_settings(stream_df.sparkSession, settings or {}):
            return writer.start()
