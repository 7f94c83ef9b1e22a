"""Survey coverage reports for farms and farmers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.cells import (
    clean_document,
    group_label,
    month_start,
    trim_whitespace,
)
from furrow.operators.joins import lookup_join
from furrow.sources.database import Database

# 2^14 HyperLogLog registers take 8 KB and give a distinct count with a standard error of 0.8%.
_SKETCH_LG_K = 14


def compute_farm_coverage(visits_df: DataFrame, database: Database) -> DataFrame:
    """Return the registered and visited farm code counts and the last visit time per municipality."""
    owners_df = database.read("soc_people").selectExpr("id AS farmer", "municipality")
    registered_df = (
        lookup_join(
            database.read("far_farms").select("farmer", "ext_id"),
            owners_df,
            ["farmer"],
            "inner",
        )
        .select("municipality", "ext_id")
        .dropna()
        .distinct()
    )
    visited_df = visits_df.groupBy(trim_whitespace("farm_code").alias("ext_id")).agg(
        F.lit(True).alias("visited"), F.max("submitted_at").alias("last_visit")
    )
    counts_df = (
        lookup_join(registered_df, visited_df, ["ext_id"])
        .groupBy(F.col("municipality").alias("municipality_id"))
        .agg(
            F.count("*").alias("n_farms"),
            F.count("visited").alias("n_visited"),
            F.max("last_visit").alias("last_visit"),
        )
    )
    municipalities_df = database.read("con_municipalities").selectExpr(
        "id AS municipality_id", "name AS municipality_name", "parent AS state"
    )
    states_df = database.read("con_states").selectExpr(
        "id AS state", "name AS state_name", "parent AS country"
    )
    countries_df = database.read("con_countries").selectExpr(
        "id AS country", "name AS country_name"
    )
    return (
        municipalities_df.join(states_df, "state", "left")
        .join(countries_df, "country", "left")
        .join(counts_df, "municipality_id", "left")
        .fillna(0, ["n_farms", "n_visited"])
        .drop("state", "country")
    )


def build_farmer_sketches(visits_df: DataFrame) -> DataFrame:
    """Return the visit row count and a mergeable HyperLogLog sketch of farmers per country and month."""
    valid_visits_df = visits_df.select(
        group_label("farmer_country").alias("country_name"),
        month_start("submitted_at").alias("month_start"),
        clean_document("farmer_doc").alias("document"),
    ).filter("month_start IS NOT NULL AND document IS NOT NULL")
    return valid_visits_df.groupBy("country_name", "month_start").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("document", _SKETCH_LG_K).alias("farmers"),
    )


def estimate_distinct_farmers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct farmers per country and month, per country, per month and overall.

    Sketches merge as a set union, so a farmer visited in two months is counted once in a total.
    """
    aggregations = [
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("farmers")).alias("n_farmers"),
    ]
    group_keys = ["country_name", "month_start"]
    grouped_df = sketches_df.groupingSets(
        [group_keys, group_keys[:1], group_keys[1:]], *group_keys
    ).agg(*aggregations)
    return grouped_df.unionByName(
        sketches_df.agg(*aggregations), allowMissingColumns=True
    )
