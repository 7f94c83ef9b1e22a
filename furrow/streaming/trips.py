"""Incremental sessionization of each technician's visits into field trips."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.functions.cells import clean_document
from furrow.operators.joins import lookup_join
from furrow.session import checkpoint
from furrow.sources.tables import CompactingTable, KeyedTable
from furrow.streaming.job import StreamingJob

GAP_HOURS = 3
_SLOT_KEYS = ["tech_doc", "slot"]
_TRIP_KEYS = ["tech_doc", "started_at"]
_DAY_EXPRS = [f"slot DIV {24 // GAP_HOURS}"]


class FieldTrips(StreamingJob):
    """Maintains trips: sessions in which a technician's consecutive visits are at most ``GAP_HOURS`` apart.

    Time is divided into slots as long as the session gap. Visits in one slot always share a trip, and a
    new visit can only affect trips in its own slot and the two adjacent ones. Each trip is therefore stored
    once per slot, both tables are clustered by day, and a batch reads only the affected days.
    """

    @cached_property
    def _visits(self) -> CompactingTable:
        schema = (
            "tech_doc string, slot bigint, submitted_at timestamp_ntz, row_key string"
        )
        return CompactingTable(self.spark, f"{self.folder}/visits", schema, _DAY_EXPRS)

    @cached_property
    def _trips(self) -> KeyedTable:
        schema = "tech_doc string, started_at timestamp_ntz, ended_at timestamp_ntz, n_visits bigint, slot bigint"
        return KeyedTable(
            self.spark, f"{self.folder}/trips", schema, _SLOT_KEYS, _DAY_EXPRS
        )

    def start(self, visits_df: DataFrame) -> StreamingQuery:
        tech_doc = clean_document("tech_doc").alias("tech_doc")
        slot = _time_slot("submitted_at").alias("slot")
        return self._start(
            visits_df.select(tech_doc, slot, "submitted_at", "row_key").dropna()
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        incoming_df = checkpoint(batch_df)
        candidate_slots_df = incoming_df.selectExpr(
            "tech_doc", "explode(sequence(slot - 1, slot + 1)) AS slot"
        )
        affected_trips_df = (
            self._trips.read(matching=candidate_slots_df).drop("slot").distinct()
        )
        trip_slots_df = checkpoint(
            _explode_slots(affected_trips_df).select(*_SLOT_KEYS)
        )
        stored_visits_df = lookup_join(
            self._visits.near(trip_slots_df), trip_slots_df, _SLOT_KEYS, "left_semi"
        )
        self._trips.merge(
            _explode_slots(
                sessionize_visits(incoming_df.unionByName(stored_visits_df))
            ),
            label,
        )
        self._visits.append(incoming_df, label)

    def read(self) -> DataFrame:
        """Return one row per trip, with its distinct visit count."""
        return (
            self._trips.read()
            .filter(F.col("slot") == _time_slot("started_at"))
            .drop("slot")
        )


def sessionize_visits(visits_df: DataFrame) -> DataFrame:
    """Group visits into trips by time slot. Only slots are sorted, at most eight per technician per day."""
    slot_window = Window.partitionBy("tech_doc").orderBy("slot")
    session_gap = F.expr(f"INTERVAL {GAP_HOURS} HOURS")
    is_same_trip = F.col("first") <= F.lag("last").over(slot_window) + session_gap
    slots_df = (
        visits_df.groupBy(*_SLOT_KEYS)
        .agg(F.min("submitted_at").alias("first"), F.max("submitted_at").alias("last"))
        .withColumn("start", F.when(is_same_trip, None).otherwise(F.col("first")))
        .select(*_SLOT_KEYS, F.max("start").over(slot_window).alias("started_at"))
    )
    return (
        lookup_join(visits_df, slots_df, _SLOT_KEYS)
        .groupBy(*_TRIP_KEYS)
        .agg(
            F.max("submitted_at").alias("ended_at"),
            F.count_distinct("row_key").alias("n_visits"),
        )
    )


def _explode_slots(trips_df: DataFrame) -> DataFrame:
    return trips_df.withColumn(
        "slot", F.explode(F.sequence(_time_slot("started_at"), _time_slot("ended_at")))
    )


def _time_slot(timestamp_col: str) -> Column:
    return F.expr(
        f"floor((unix_date(date({timestamp_col})) * 24L + hour({timestamp_col})) / {GAP_HOURS})"
    )
