"""Incremental join of plots to their visits when the two sheets arrive separately."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.functions.cells import trim_whitespace
from furrow.operators.joins import union_all
from furrow.session import checkpoint
from furrow.sources.tables import CompactingTable
from furrow.streaming.job import StreamingJob

_PAIR_SCHEMA = (
    "file_name string, plot_row bigint, visit_row bigint,"
    " event string, farmer_doc string, farm_code string"
)
_JOIN_KEYS = ["file_name", "visit_key"]


class PlotMatcher(StreamingJob):
    """Joins plot rows to their visit rows and writes each pair as soon as both have arrived.

    A row may stay unmatched indefinitely, and a duplicate visit may arrive at any time, so a
    stream-stream join could never evict its state. Rows are buffered in a table instead, and each
    batch reads only the hash buckets of its own files.
    """

    @cached_property
    def _pairs(self) -> CompactingTable:
        return CompactingTable(self.spark, f"{self.folder}/pairs", _PAIR_SCHEMA)

    @cached_property
    def _arrivals(self) -> CompactingTable:
        return CompactingTable(
            self.spark,
            f"{self.folder}/arrivals",
            f"{_PAIR_SCHEMA}, visit_key string",
            ["file_name"],
        )

    def start(self, visits_df: DataFrame, plots_df: DataFrame) -> StreamingQuery:
        visits_df = visits_df.select(
            "file_name",
            F.col("row_key").alias("visit_key"),
            F.col("row_no").alias("visit_row"),
            *(
                trim_whitespace(name).alias(name)
                for name in ("farmer_doc", "farm_code")
            ),
        )
        plots_df = plots_df.selectExpr(
            "file_name",
            "parent_key AS visit_key",
            "row_no AS plot_row",
            "row_key AS event",
        )
        return self._start(union_all([visits_df, plots_df]))

    def process(self, batch_df: DataFrame, label: str) -> None:
        incoming_df = checkpoint(batch_df)
        stored_df = self._arrivals.near(incoming_df)
        pairs_df = union_all(
            [
                _select_plots(incoming_df).join(
                    _visits(incoming_df.unionByName(stored_df)), _JOIN_KEYS
                ),
                _select_plots(stored_df).join(_visits(incoming_df), _JOIN_KEYS),
            ]
        )
        # Write the pairs first: they are computed from the pre-batch state of the arrivals table.
        self._pairs.append(pairs_df.drop("visit_key"), label)
        self._arrivals.append(incoming_df, label)

    def read(self) -> DataFrame:
        """Return all matched pairs, plus each unmatched plot row once, with null visit columns."""
        pairs_df = self._pairs.read()
        plot_keys = ["file_name", "plot_row"]
        unmatched_df = _select_plots(self._arrivals.read()).join(
            pairs_df.select(*plot_keys), plot_keys, "left_anti"
        )
        return union_all([pairs_df, unmatched_df]).select(
            *plot_keys, "visit_row", "event", "farmer_doc", "farm_code"
        )


def _select_plots(df: DataFrame) -> DataFrame:
    return df.filter("plot_row IS NOT NULL").select(*_JOIN_KEYS, "plot_row", "event")


def _visits(df: DataFrame) -> DataFrame:
    return df.filter("visit_row IS NOT NULL").drop("plot_row", "event")
