"""Cluster identity documents by shared phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.cells import clean_document, clean_phone
from furrow.operators.components import connected_components
from furrow.operators.joins import lookup_join
from furrow.session import checkpoint


def cluster_by_phone(contacts: DataFrame, max_docs_per_phone: int = 5) -> DataFrame:
    """Return each cleaned ``document`` with its cluster's key (the smallest document) and size.

    ``contacts`` has raw ``document`` and ``phone`` columns. A phone shared by more than
    ``max_docs_per_phone`` documents is treated as a placeholder (e.g. an office number) and ignored.
    """
    document_phones = checkpoint(
        contacts.select(
            clean_document("document").alias("document"),
            clean_phone("phone").alias("phone"),
        )
        .filter("document IS NOT NULL")
        .distinct()
    )
    # One extra document is enough to detect a placeholder. Spark applies this limit before the shuffle.
    row_num = F.row_number().over(Window.partitionBy("phone").orderBy("document"))
    edges = (
        document_phones.filter("phone IS NOT NULL")
        .withColumn("place", row_num)
        .filter(F.col("place") <= max_docs_per_phone + 1)
        .groupBy("phone")
        .agg(F.collect_list("document").alias("sharers"))
        .filter(F.size("sharers").between(2, max_docs_per_phone))
        .select(
            F.array_min("sharers").alias("first"), F.explode("sharers").alias("other")
        )
    )
    components = connected_components(edges).toDF("document", "root")
    member_counts = components.groupBy(F.col("root").alias("cluster_key")).agg(
        F.count("*").alias("others")
    )
    clustered = lookup_join(
        document_phones.select("document").distinct(), components, ["document"]
    ).selectExpr("document", "coalesce(root, document) AS cluster_key")
    return lookup_join(clustered, member_counts, ["cluster_key"]).selectExpr(
        "document", "cluster_key", "1 + coalesce(others, 0) AS cluster_size"
    )
