"""Streaming ingestion of uploaded workbooks."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.operators.joins import union_all
from furrow.schema import EXPORT_LAYOUT, SheetLayout
from furrow.session import checkpoint, run_concurrently
from furrow.sources.tables import CompactingTable
from furrow.sources.uploads import Uploads
from furrow.sources.workbooks import Workbooks
from furrow.streaming.job import StreamingJob


class WorkbookInbox(StreamingJob):
    """Ingests each workbook in ``inbox`` exactly once, appending to one raw table per sheet.

    Files must be moved into the inbox atomically. Uploads are deduplicated by file name.
    The ``files`` table lists every file, with a ``reason`` if it was quarantined.
    Empty files and names that start with ``_`` or ``.`` are ingested at startup and after each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inbox: str,
        layout: Sequence[SheetLayout] = EXPORT_LAYOUT,
        interval: str | None = None,
    ):
        super().__init__(spark, folder, interval)
        self._inbox = Uploads(spark, inbox)
        self._layout = layout
        self._overlooked = CompactingTable(
            spark, f"{folder}/overlooked", "file_name string"
        )
        self.files = CompactingTable(
            spark, f"{folder}/files", "file_name string, reason string"
        )
        self.sheets = {
            sheet.name: CompactingTable(spark, f"{folder}/{sheet.name}", sheet.schema)
            for sheet in layout
        }

    def start(self, files_per_batch: int = 10_000) -> StreamingQuery:
        self._sweep()
        return self._start(self._inbox.stream(files_per_batch))

    def process(self, batch_df: DataFrame, label: str) -> None:
        self._ingest(batch_df, label)
        self._sweep()

    def _sweep(self) -> None:
        """Ingest the empty and hidden files that Spark's file stream source skips.

        The file list is persisted first, so that an interrupted sweep resumes with the same files.
        """
        if (latest_label := self._overlooked.latest_label()) and not self.files.has(
            latest_label
        ):
            self._ingest(
                self._inbox.fetch(self._overlooked.appended(latest_label)), latest_label
            )
        new_files_df = checkpoint(
            self._inbox.overlooked().join(
                self._overlooked.read(), "file_name", "left_anti"
            )
        )
        if not new_files_df.isEmpty():
            label = f"sweep-{uuid.uuid4().hex}"
            self._overlooked.append(new_files_df, label)
            self._ingest(self._inbox.fetch(new_files_df), label)

    def _ingest(self, files_df: DataFrame, label: str) -> None:
        workbooks = Workbooks(files_df, self._layout)
        sheets = workbooks.sheets()
        run_concurrently(
            self.spark,
            lambda name: self.sheets[name].append(sheets[name], label),
            sheets,
        )
        self.files.append(
            workbooks.file_names().join(workbooks.quarantined, "file_name", "left"),
            label,
        )

    def read(self) -> DataFrame:
        """Return one row per file, with its ``status`` and a row count column named after each sheet."""
        sheet_dfs = (
            table.read().select("file_name", F.lit(name).alias("sheet"))
            for name, table in self.sheets.items()
        )
        return (
            union_all([self.files.read(), *sheet_dfs])
            .groupBy("file_name")
            .agg(
                F.expr("if(count(reason) = 0, 'ingested', 'quarantined') AS status"),
                *(
                    F.count_if(F.col("sheet") == name).alias(name)
                    for name in self.sheets
                ),
            )
        )
