"""Streaming jobs that process visit rows."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.functions.cells import (
    clean_document,
    column,
    group_label,
    is_blank,
    trim_whitespace,
)
from furrow.schema import EXPORT_ORDER
from furrow.session import checkpoint
from furrow.sources.tables import CompactingTable, KeyedTable
from furrow.streaming.job import StreamingJob

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Use RocksDB so that state that grows with the input is stored on executor disk, not in memory.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# One row per day and country needs few state partitions, and each is committed after every batch.
_SMALL_STATE_SETTINGS = {_SHUFFLE_PARTITIONS_KEY: "8"}


class FarmerContacts(StreamingJob):
    """Maintains each farmer's latest name, phone and town, even when visits arrive out of order."""

    @cached_property
    def quarantine(self) -> CompactingTable:
        """Rows rejected for lacking a valid document or a name, with the rejection ``reason``."""
        return CompactingTable(self.spark, f"{self.folder}/quarantine")

    @cached_property
    def _farmers(self) -> KeyedTable:
        schema = (
            "document string, submitted_at timestamp_ntz, file_name string, row_no bigint,"
            " name string, phone string, town string, n_rows bigint"
        )
        return KeyedTable(self.spark, f"{self.folder}/farmers", schema, ["document"])

    def start(
        self, visits_df: DataFrame, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start a stateful aggregation that emits only the farmers updated by each micro-batch.

        Per-farmer state is held in Spark's state store, so a batch never reads the target table.
        ``state_partitions`` cannot be changed after the first start.
        """
        reason = F.when(F.isnull("document"), "no document").when(
            is_blank("farmer_name"), "no name"
        )
        flagged_df = visits_df.withColumn(
            "document", clean_document("farmer_doc")
        ).withColumn("reason", reason)
        contact_cols = (
            trim_whitespace(f"farmer_{name}").alias(name)
            for name in ("name", "phone", "town")
        )
        # Structs compare field by field with nulls first, so the max is the latest row.
        latest_record = F.max(F.struct("submitted_at", *EXPORT_ORDER, *contact_cols))
        # Each rejected row forms its own group, so it passes through the aggregation to the quarantine table.
        rejected_record = F.when(
            F.isnotnull("reason"), F.struct(*map(column, flagged_df.columns))
        )
        state_df = flagged_df.groupBy("document", rejected_record.alias("refused")).agg(
            latest_record.alias("latest"), F.count("*").alias("n_rows")
        )
        return self._start(
            state_df,
            output_mode="update",
            settings=_large_state_settings(state_partitions),
        )

    def process(self, batch_df: DataFrame, batch_label: str) -> None:
        updates_df = checkpoint(batch_df)
        self.quarantine.append(
            updates_df.filter("refused IS NOT NULL").select("refused.*"), batch_label
        )
        self._farmers.merge(
            updates_df.filter("refused IS NULL").select(
                "document", "latest.*", "n_rows"
            ),
            batch_label,
        )

    def read(self) -> DataFrame:
        """Return the latest contact details and the valid row count for each document."""
        farmers_df = self._farmers.read()
        return farmers_df.select(
            "document", "name", "phone", "town", "submitted_at", "n_rows"
        )


class DistinctSubmissions(StreamingJob):
    """Deduplicates submissions, emitting each row version once and dropping unchanged re-exports."""

    SPREAD = 64

    @cached_property
    def _versions(self) -> CompactingTable:
        return CompactingTable(self.spark, f"{self.folder}/versions")

    def start(
        self, sheet_df: DataFrame, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start deduplicating on a content digest, so the state store does not hold full rows.

        Streaming deduplication sends all duplicates of a key to one task. To limit skew, rows are
        first deduplicated within ``SPREAD`` salt buckets, leaving at most that many per key for the
        final pass. ``state_partitions`` defaults to the session's shuffle partitions and cannot be
        changed after the first start.
        """
        content_cols = (
            column(name).cast("string")
            for name in sheet_df.columns
            if name not in EXPORT_ORDER
        )
        salted_df = sheet_df.withColumns(
            {
                "_digest": F.unhex(F.sha2(F.to_json(F.array(*content_cols)), 256)),
                "_salt": F.pmod(F.xxhash64(*EXPORT_ORDER), F.lit(self.SPREAD)),
            }
        )
        deduped_df = salted_df.dropDuplicates(["_digest", "_salt"]).dropDuplicates(
            ["_digest"]
        )
        return self._start(
            deduped_df.drop("_digest", "_salt", *EXPORT_ORDER),
            settings=_large_state_settings(state_partitions),
        )

    def process(self, batch_df: DataFrame, batch_label: str) -> None:
        # Materialize the batch even if the write is skipped; otherwise the state store does not commit.
        self._versions.append(checkpoint(batch_df), batch_label)

    def read(self) -> DataFrame:
        """Return all distinct row versions, without the ``EXPORT_ORDER`` columns."""
        return self._versions.read()


class DailyIntake(StreamingJob):
    """Counts visit rows and basic data quality failures per day and country."""

    @cached_property
    def _counts(self) -> KeyedTable:
        schema = (
            "visit_day date, country_name string,"
            " n_rows bigint, n_bad_document bigint, n_no_name bigint"
        )
        keys = ["visit_day", "country_name"]
        return KeyedTable(self.spark, f"{self.folder}/counts", schema, keys)

    def start(self, visits_df: DataFrame) -> StreamingQuery:
        """Start a stateful aggregation that emits only the counts updated by each micro-batch."""
        visit_day = F.col("submitted_at").cast("date")
        counts_df = (
            visits_df.filter("submitted_at IS NOT NULL")
            .groupBy(
                visit_day.alias("visit_day"),
                group_label("farmer_country").alias("country_name"),
            )
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(clean_document("farmer_doc").isNull()).alias(
                    "n_bad_document"
                ),
                F.count_if(is_blank("farmer_name")).alias("n_no_name"),
            )
        )
        return self._start(
            counts_df, output_mode="update", settings=_SMALL_STATE_SETTINGS
        )

    def process(self, batch_df: DataFrame, batch_label: str) -> None:
        # Materialize the batch even if the write is skipped; otherwise the state store does not commit.
        self._counts.merge(checkpoint(batch_df), batch_label)

    def read(self) -> DataFrame:
        return self._counts.read()


def _large_state_settings(n_partitions: int | None) -> dict[str, str]:
    return _LARGE_STATE_SETTINGS | (
        {_SHUFFLE_PARTITIONS_KEY: str(n_partitions)} if n_partitions else {}
    )
