"""Crop, harvest and fertilizer reports in standard units. Re-exported rows are deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.cells import (
    UNKNOWN,
    clean_document,
    group_label,
    positive_or_null,
    trim_whitespace,
)
from furrow.operators.dedup import get_latest_rows
from furrow.operators.joins import lookup_join
from furrow.operators.units import standard_value
from furrow.rules import RuleBook

M2_PER_HECTARE = 10_000
KG_PER_TONNE = 1_000


def area_m2(plots: DataFrame, rules: RuleBook) -> Column:
    """Return the plot area in square metres, or null if it is not positive or its unit is unknown."""
    return positive_or_null(standard_value(rules, plots, "general", "area")).alias(
        "area_m2"
    )


def harvest_kg(plots: DataFrame, rules: RuleBook) -> Column:
    """Return the harvest weight in kg, or null if it is not positive or its unit is unknown."""
    return positive_or_null(standard_value(rules, plots, "harvest", "amount")).alias(
        "harvest_kg"
    )


def sown_kg(plots: DataFrame, rules: RuleBook) -> Column:
    """Return the seed weight in kg, or null if it is not positive or its unit is unknown."""
    return positive_or_null(standard_value(rules, plots, "sowing", "quantity")).alias(
        "sown_kg"
    )


def applied_kg(applications: DataFrame, rules: RuleBook) -> Column:
    """Return the applied fertilizer weight in kg, or null if it is not positive or its unit is unknown."""
    return positive_or_null(
        standard_value(rules, applications, "fertilizer", "amount")
    ).alias("applied_kg")


def per_hectare(amount_col: str) -> Column:
    return F.col(amount_col) / F.col("area_m2") * M2_PER_HECTARE


def compute_fertilizer_totals(applications: DataFrame, rules: RuleBook) -> DataFrame:
    """Aggregate ``n_applications`` and ``fertilizer_kg`` by plot ``row_key``."""
    return (
        get_latest_rows(applications, "parent_key", applied_kg(applications, rules))
        .groupBy(F.col("parent_key").alias("row_key"))
        .agg(
            F.count("*").alias("n_applications"),
            F.sum("applied_kg").alias("fertilizer_kg"),
        )
    )


def build_event_table(
    visits: DataFrame, plots: DataFrame, applications: DataFrame, rules: RuleBook
) -> DataFrame:
    """Return one row per production event, with its farmer, crop, area, harvest and fertilizer."""
    events = _get_latest_harvests(plots, rules, crop=trim_whitespace("general_crop"))
    farmers = get_latest_rows(
        visits,
        clean_document("farmer_doc").alias("farmer_doc"),
        trim_whitespace("farmer_state").alias("farmer_state"),
    )
    return (
        _join_visits(events, farmers)
        .join(compute_fertilizer_totals(applications, rules), "row_key", "left")
        .select(
            F.col("row_key").alias("event"),
            "farmer_doc",
            "farmer_state",
            "crop",
            "area_m2",
            "harvest_kg",
            per_hectare("harvest_kg").alias("yield_kg_ha"),
            F.expr("coalesce(n_applications, 0) AS n_applications"),
            "fertilizer_kg",
            per_hectare("fertilizer_kg").alias("fertilizer_kg_ha"),
        )
    )


def compute_regional_yields(
    visits: DataFrame, plots: DataFrame, rules: RuleBook
) -> DataFrame:
    """Aggregate area, production and yield per crop by state, by country and overall."""
    events = _get_latest_harvests(plots, rules, crop=group_label("general_crop"))
    regions = get_latest_rows(
        visits,
        group_label("farmer_country").alias("country_name"),
        group_label("farmer_state").alias("state_name"),
    )
    harvests = _join_visits(events.dropna(subset=["area_m2", "harvest_kg"]), regions)
    group_cols = ["crop", "country_name", "state_name"]
    hectares = F.sum("area_m2") / M2_PER_HECTARE
    tonnes = F.sum("harvest_kg") / KG_PER_TONNE
    rollup_level = F.grouping("country_name") + F.grouping("state_name")
    grain = F.lit(["state", "country", "all"])[rollup_level]
    return (
        harvests.fillna(UNKNOWN, group_cols)
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            grain.alias("grain"),
            F.count("*").alias("n_events"),
            hectares.alias("hectares"),
            tonnes.alias("tonnes"),
            F.try_divide(tonnes, hectares).alias("tonnes_per_ha"),
        )
    )


def _get_latest_harvests(plots: DataFrame, rules: RuleBook, crop: Column) -> DataFrame:
    measures = area_m2(plots, rules), harvest_kg(plots, rules)
    return get_latest_rows(plots, "parent_key", crop.alias("crop"), *measures)


def _join_visits(plots: DataFrame, visits: DataFrame) -> DataFrame:
    return lookup_join(
        plots, visits.withColumnRenamed("row_key", "parent_key"), ["parent_key"]
    )
