"""Slowly changing dimension (SCD Type 2) history of each farmer's phone and town."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.cells import clean_document, trim_to_null
from furrow.operators.dedup import get_latest_rows
from furrow.operators.ordering import add_chunk_column, with_next, with_running_total


def build_contact_history(visits_df: DataFrame) -> DataFrame:
    """Collapse a farmer's consecutive visits with the same phone and town into one effective-dated version."""
    latest_visits_df = get_latest_rows(
        visits_df,
        clean_document("farmer_doc").alias("document"),
        "submitted_at",
        trim_to_null("farmer_phone").alias("phone"),
        trim_to_null("farmer_town").alias("town"),
    ).dropna(subset=["document", "submitted_at"])
    partition_keys = ["document"]
    sort_keys = ["submitted_at", "row_key"]
    df = add_chunk_column(latest_visits_df, partition_keys, sort_keys)
    df = with_next(
        df, "next", F.struct("phone", "town", "submitted_at"), partition_keys, sort_keys
    )
    df = df.withColumn(
        "changes", F.expr("NOT (phone <=> next.phone AND town <=> next.town)")
    )
    df = with_running_total(
        df, "earlier_changes", F.expr("int(changes)"), partition_keys, sort_keys
    )
    version_no = F.expr("int(earlier_changes + 1) AS version_no")
    return df.groupBy("document", version_no, "phone", "town").agg(
        F.count("*").alias("n_visits"),
        F.min("submitted_at").alias("valid_from"),
        F.expr("max(if(changes, next.submitted_at, NULL)) AS valid_to"),
    )
