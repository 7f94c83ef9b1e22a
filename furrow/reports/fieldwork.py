"""Fieldwork reports for the technicians' supervisors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.form import Question
from furrow.functions.cells import (
    clean_document,
    trim_to_null_array,
    month_start,
    trim_whitespace,
)
from furrow.operators.dedup import get_latest_rows
from furrow.session import checkpoint

# A three-digit hex prefix splits each technician's visits into 4,096 equal-width hash buckets.
_HASH_PREFIX_DIGITS = 3


def build_scorecard(
    visits_df: DataFrame, plots_df: DataFrame, questions: Sequence[Question]
) -> DataFrame:
    """Count visits, farmers, plots and blank answers to the plot ``questions`` per technician and month."""
    answers = trim_to_null_array([question.column for question in questions])
    blank_count = len(questions) - F.size(F.array_compact(answers))
    plot_counts_df = (
        get_latest_rows(plots_df, "parent_key", blank_count.alias("blanks"))
        .groupBy(F.col("parent_key").alias("row_key"))
        .agg(F.count("*").alias("plots"), F.sum("blanks").alias("blanks"))
    )
    latest_visits_df = get_latest_rows(
        visits_df,
        clean_document("tech_doc").alias("tech_doc"),
        month_start("submitted_at").alias("month_start"),
        clean_document("farmer_doc").alias("farmer"),
    )
    return (
        latest_visits_df.join(plot_counts_df, "row_key", "left")
        .fillna(0, ["plots", "blanks"])
        .groupBy("tech_doc", "month_start")
        .agg(
            F.count("*").alias("n_visits"),
            F.count_distinct("farmer").alias("n_farmers"),
            F.sum("plots").alias("n_plots"),
            F.sum("blanks").alias("n_blank"),
        )
        .withColumn(
            "blank_share", F.try_divide("n_blank", F.col("n_plots") * len(questions))
        )
    )


def sample_back_checks(visits_df: DataFrame, one_in: int = 20) -> DataFrame:
    """Sample ``1 / one_in`` of each technician's current visits, rounded up, in row key hash order.

    Visits are bucketed by hash prefix and counted. Only the buckets that overlap the sample are
    then sorted, each independently, which avoids task skew from technicians with many visits.
    """
    latest_visits_df = get_latest_rows(
        visits_df,
        clean_document("tech_doc").alias("tech_doc"),
        trim_whitespace("farmer_phone").alias("farmer_phone"),
    ).withColumn("lot", F.sha2("row_key", 256))
    bucket_key = F.struct(
        "tech_doc", F.substring("lot", 1, _HASH_PREFIX_DIGITS).alias("digits")
    )
    latest_visits_df = checkpoint(latest_visits_df.withColumn("stretch", bucket_key))
    technician_window = Window.partitionBy("stretch.tech_doc")
    sampled_buckets_df = (
        latest_visits_df.groupBy("stretch")
        .count()
        .select(
            "stretch",
            F.sum("count").over(technician_window).alias("n_visits"),
            (
                F.sum("count").over(technician_window.orderBy("stretch.digits"))
                - F.col("count")
            ).alias("earlier"),
        )
        .filter(F.col("earlier") * one_in < F.col("n_visits"))
    )
    rank_in_bucket = F.row_number().over(Window.partitionBy("stretch").orderBy("lot"))
    return (
        latest_visits_df.join(sampled_buckets_df, "stretch")
        .withColumn("draw_no", F.col("earlier") + rank_in_bucket)
        .filter((F.col("draw_no") - 1) * one_in < F.col("n_visits"))
        .select("row_key", "tech_doc", "draw_no", "n_visits", "farmer_phone")
    )
