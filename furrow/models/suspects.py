"""Rule-based anomaly detection for careless or fabricated interviews."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.cells import (
    clean_document,
    trim_to_null_array,
    number,
    trim_whitespace,
)
from furrow.functions.geo import parse_lat_lon, great_circle_distance, to_cartesian
from furrow.functions.serials import SPREADSHEET_EPOCH, serial_to_timestamp
from furrow.operators.dedup import get_latest_rows
from furrow.operators.joins import lookup_join
from furrow.operators.ordering import add_chunk_column, with_previous
from furrow.session import checkpoint

# Maps each anomaly name to a SQL predicate on the features of one visit.
ANOMALY_RULES = {
    "rushed": "minutes_since_previous < 10",
    "at night": "hour(submitted_at) NOT BETWEEN 5 AND 20",
    "impossible travel": "km_from_previous > 5 + 2 * minutes_since_previous",
    "same spot as another farm": "km_from_previous < 0.02 AND other_farm",
    "plot far from farm": "km_to_farthest_plot > 25",
    "mostly blank": "blank_share > 0.5",
    "copied answers": "n_copied_plots > 0",
    "only round numbers": "n_numbers >= 4 AND n_round = n_numbers",
    "impossible dates": "n_reversed_seasons > 0 OR last_sown > submitted_at",
    "identical applications": "n_amounts >= 4 AND least_amount = greatest_amount",
}

_PLOT_NUMERIC_COLUMNS = ("general_area", "sowing_quantity", "harvest_amount")
_NON_ANSWER_COLUMNS = ("row_key", "parent_key", "file_name", "row_no", "plot_name")


def score_interviews(
    visits: DataFrame, plots: DataFrame, applications: DataFrame
) -> DataFrame:
    """Return one row per current visit, with its anomalies (``signs``) and ``score`` in bits.

    Each anomaly contributes its surprisal: -log2 of the fraction of visits that have it. Anomalies
    that are common in a survey, perhaps because of a faulty device, therefore add little, and no
    weights need manual tuning. A high score is a reason for a back check, not proof.
    """
    visit_features = checkpoint(_build_visit_features(visits))
    farms = visit_features.selectExpr("row_key AS parent_key", "at AS farm_at")
    features = visit_features.join(
        _build_plot_features(plots, applications, farms), "row_key", "left"
    )
    anomaly_exprs = (
        F.when(F.expr(condition), name) for name, condition in ANOMALY_RULES.items()
    )
    flagged = checkpoint(
        features.select(
            "row_key",
            "tech_doc",
            "submitted_at",
            "minutes_since_previous",
            "km_from_previous",
            "blank_share",
            F.array_compact(F.array(*anomaly_exprs)).alias("signs"),
        )
    )
    rates = flagged.agg(
        *(F.avg(F.array_contains("signs", name).cast("int")) for name in ANOMALY_RULES)
    ).first()
    surprisals = (
        F.array_contains("signs", name).cast("int") * math.log2(1 / rate)
        for name, rate in zip(ANOMALY_RULES, rates)
        if rate
    )
    return flagged.withColumns(
        {"score": sum(surprisals, F.lit(0.0)), "signs": F.array_join("signs", ", ")}
    )


def _build_visit_features(visits: DataFrame) -> DataFrame:
    """Compute features that compare each visit with the same technician's previous visit."""
    latest_visits = get_latest_rows(
        visits.withColumns(parse_lat_lon("farm_gps")),
        clean_document("tech_doc").alias("tech_doc"),
        "submitted_at",
        F.upper(trim_whitespace("farm_code")).alias("farm"),
        to_cartesian(F.col("latitude"), F.col("longitude")).alias("at"),
    )
    group_keys = ["tech_doc"]
    sort_keys = ["submitted_at", "row_key"]
    visit_struct = F.when(
        F.col("tech_doc").isNotNull(), F.struct("submitted_at", "farm", "at")
    )
    chunked = add_chunk_column(latest_visits, group_keys, sort_keys)
    elapsed_seconds = F.timestamp_diff("SECOND", "last.submitted_at", "submitted_at")
    return with_previous(
        chunked, "last", visit_struct, group_keys, sort_keys
    ).withColumns(
        {
            "minutes_since_previous": elapsed_seconds / 60,
            "km_from_previous": great_circle_distance(F.col("at"), F.col("last.at"))
            / 1000,
            "other_farm": F.col("farm") != F.col("last.farm"),
        }
    )


def _build_plot_features(
    plots: DataFrame, applications: DataFrame, farms: DataFrame
) -> DataFrame:
    """Aggregate plots and their fertilizer applications into per-visit features."""
    answer_columns = [
        name
        for name in plots.columns
        if name not in _NON_ANSWER_COLUMNS and not name.endswith("_unit")
    ]
    latest_plots = checkpoint(
        get_latest_rows(
            plots.withColumns(parse_lat_lon("general_location")),
            "parent_key",
            trim_to_null_array(answer_columns).alias("answers"),
            # The device fills in the location, so it differs even between copied plots.
            trim_to_null_array(
                [name for name in answer_columns if name != "general_location"]
            ).alias("typed"),
            F.array(*map(number, _PLOT_NUMERIC_COLUMNS)).alias("numbers"),
            number("sowing_date").alias("sown"),
            number("harvest_date").alias("harvested"),
            to_cartesian(F.col("latitude"), F.col("longitude")).alias("at"),
        ).selectExpr(
            "* EXCEPT (answers, typed, numbers)",
            "array_compact(numbers) AS numbers",
            "1 - size(array_compact(answers)) / size(answers) AS blank_share",
            "xxhash64(to_json(typed)) AS pattern",
        )
    )
    # Plots with few numeric answers can match by chance, so exclude them from duplicate detection.
    duplicate_hashes = (
        latest_plots.filter("size(numbers) >= 2")
        .groupBy("pattern")
        .agg((F.min("parent_key") != F.max("parent_key")).alias("copied"))
        .filter("copied")
    )
    fertilizer_stats = (
        get_latest_rows(
            applications, "parent_key", number("fertilizer_amount").alias("amount")
        )
        .groupBy(F.col("parent_key").alias("row_key"))
        .agg(
            F.count("amount").alias("n"),
            F.min("amount").alias("low"),
            F.max("amount").alias("high"),
        )
    )
    return (
        lookup_join(
            lookup_join(latest_plots, duplicate_hashes, ["pattern"]),
            farms,
            ["parent_key"],
        )
        .join(fertilizer_stats, "row_key", "left")
        .groupBy(F.col("parent_key").alias("row_key"))
        .agg(
            F.avg("blank_share").alias("blank_share"),
            F.count("copied").alias("n_copied_plots"),
            F.sum(F.size("numbers")).alias("n_numbers"),
            F.expr("sum(size(filter(numbers, n -> n % 5 = 0))) AS n_round"),
            F.count_if(F.col("harvested") < F.col("sown")).alias("n_reversed_seasons"),
            serial_to_timestamp(F.max("sown"), SPREADSHEET_EPOCH).alias("last_sown"),
            F.sum("n").alias("n_amounts"),
            F.min("low").alias("least_amount"),
            F.max("high").alias("greatest_amount"),
            F.max(great_circle_distance(F.col("at"), F.col("farm_at")) / 1000).alias(
                "km_to_farthest_plot"
            ),
        )
    )
