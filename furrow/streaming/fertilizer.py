"""Running fertilizer totals, where a corrected row replaces its earlier contribution."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.operators.dedup import dedup_keep_last
from furrow.reports.production import applied_kg
from furrow.rules import RuleBook
from furrow.schema import EXPORT_ORDER
from furrow.session import checkpoint
from furrow.sources.tables import KeyedTable, SummedTable
from furrow.streaming.job import StreamingJob

_TOTAL_KEYS = ["event", "magnitude"]


class FertilizerTotals(StreamingJob):
    """Maintains the application count and total kilograms for each production event.

    Each batch adds its rows and retracts the versions they supersede, without reading stored totals.
    Retracting an outlier from a floating-point sum would leave its rounding error behind, so
    weights are summed exactly as decimals, in buckets that each span twelve orders of magnitude.
    """

    @cached_property
    def _applications(self) -> KeyedTable:
        schema = "row_key string, file_name string, row_no bigint, event string, applied_kg double"
        return KeyedTable(
            self.spark, f"{self.folder}/applications", schema, ["row_key"]
        )

    @cached_property
    def _totals(self) -> SummedTable:
        schema = (
            "event string, magnitude bigint,"
            " n_applications bigint, n_weighed bigint, weight decimal(38, 20)"
        )
        return SummedTable(self.spark, f"{self.folder}/totals", schema, _TOTAL_KEYS)

    def start(self, applications_df: DataFrame, rules: RuleBook) -> StreamingQuery:
        event = F.col("parent_key").alias("event")
        weight = applied_kg(applications_df, rules)
        return self._start(
            applications_df.select("row_key", *EXPORT_ORDER, event, weight)
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        incoming_df = checkpoint(dedup_keep_last(batch_df, ["row_key"], EXPORT_ORDER))
        stored_df = self._applications.read(matching=incoming_df.select("row_key"))
        joined_df = incoming_df.join(
            stored_df.selectExpr("row_key", "struct(*) AS old"), "row_key", "left"
        )
        changes_df = checkpoint(
            joined_df.filter(
                "old IS NULL OR (file_name, row_no) > (old.file_name, old.row_no)"
            )
        )
        deltas_df = _signed_deltas(changes_df, 1).union(
            _signed_deltas(changes_df.select("old.*"), -1)
        )
        # Write the totals first: they are computed from the pre-batch state of the applications table.
        self._totals.append(deltas_df, label)
        self._applications.merge(changes_df.drop("old"), label)

    def read(self) -> DataFrame:
        """Return one row of totals for each event referenced by a current application."""
        weight_kg = F.expr("if(n_weighed > 0, weight * pow(10, magnitude), NULL)")
        return (
            self._totals.read()
            .groupBy("event")
            .agg(
                F.sum("n_applications").alias("n_applications"),
                F.sum("n_weighed").alias("n_weighed"),
                F.sum(weight_kg).alias("fertilizer_kg"),
            )
        )


def _signed_deltas(applications_df: DataFrame, sign: int) -> DataFrame:
    """Return each application's delta to its event's totals. ``sign`` is 1 to add or -1 to retract."""
    magnitude = F.expr("coalesce(12 * floor((log10(applied_kg) + 5) / 12), 0)")
    scaled_weight_sql = f"try_divide({sign} * applied_kg, pow(10, magnitude))"
    return (
        applications_df.filter("event IS NOT NULL")
        .withColumn("magnitude", magnitude)
        .selectExpr(
            *_TOTAL_KEYS,
            f"{sign}L AS n_applications",
            f"if(applied_kg IS NULL, 0, {sign}L) AS n_weighed",
            f"CAST({scaled_weight_sql} AS decimal(38, 20)) AS weight",
        )
    )
