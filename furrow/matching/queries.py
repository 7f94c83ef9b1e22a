"""Entry points that run the matching jobs on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.dataset import Dataset
from furrow.matching.documents import (
    match_by_normalized_key,
    find_one_digit_matches,
    screen_documents,
)
from furrow.matching.duplicates import merge_people
from furrow.matching.households import cluster_by_phone
from furrow.matching.linkage import link_undocumented
from furrow.matching.nearby import find_nearby_pairs
from furrow.operators.membership import build_bloom_filter
from furrow.session import scratch_folder
from furrow.sources.tables import save_and_reload


def repair_numeric_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize document numbers that a spreadsheet formatted as floats and match them to people."""
    dataset = Dataset(spark, folder)
    return match_by_normalized_key(dataset.visits, dataset.table("soc_people"))


def mistyped_document_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find unmatched farmer documents that differ from a stored document by one digit."""
    dataset = Dataset(spark, folder)
    return find_one_digit_matches(dataset.visits, dataset.table("soc_people"))


def screen_new_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write a Bloom filter of the stored documents and check incoming documents against it."""
    dataset = Dataset(spark, folder)
    bloom_filter = build_bloom_filter(dataset.table("soc_people"), "document")
    return screen_documents(
        dataset.visits,
        save_and_reload(bloom_filter, scratch_folder(spark, "document-filter")),
    )


def merge_duplicate_people(spark: SparkSession, folder: str) -> DataFrame:
    """Merge duplicate people in a database copy and report survivor ids and before/after farm counts."""
    database = Dataset(spark, folder).database()
    people = database.read("soc_people").select("id")
    farms_before = database.read("far_farms").selectExpr(
        "farmer AS id", "true AS before"
    )
    duplicates = merge_people(database, {"far_farms": "farmer"})
    farms_after = database.read("far_farms").selectExpr(
        "farmer AS id", "false AS before"
    )
    farm_counts = (
        farms_before.union(farms_after)
        .groupBy("id")
        .agg(
            F.count_if("before").alias("before"),
            F.count_if(~F.col("before")).alias("after"),
        )
    )
    return (
        people.join(duplicates, "id", "left")
        .join(farm_counts, "id", "left")
        .selectExpr(
            "id",
            "coalesce(survivor_id, id) AS survivor_id",
            "coalesce(before, 0) AS farms_before",
            "coalesce(after, 0) AS farms_after",
        )
    )


def household_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by shared phone number to find possible households and duplicate registrations."""
    dataset = Dataset(spark, folder)
    stored_contacts = dataset.table("soc_people").select("document", "phone")
    return cluster_by_phone(
        stored_contacts.union(dataset.visits.select("farmer_doc", "farmer_phone"))
    )


def nearby_farm_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of stored farms within 50 metres of each other."""
    return find_nearby_pairs(Dataset(spark, folder).table("far_farms"))


def link_people_without_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Link farmers without a valid document to stored people using learned match weights."""
    dataset = Dataset(spark, folder)
    towns = dataset.stored("con_municipalities")
    return link_undocumented(dataset.visits, dataset.table("soc_people"), towns)
