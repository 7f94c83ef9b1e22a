"""Deduplicate person records created by repeated loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.cells import clean_document
from furrow.operators.joins import lookup_join
from furrow.session import checkpoint
from furrow.sources.database import ParquetDatabase

# Maps each referencing table to its person foreign key column.
PERSON_REFERENCES = {"far_farms": "farmer", "soc_technical_assistants": "person"}


def merge_people(
    database: ParquetDatabase, foreign_keys: Mapping[str, str] = PERSON_REFERENCES
) -> DataFrame:
    """Keep the lowest id per cleaned document and return ``id`` and ``survivor_id`` for removed rows.

    Foreign keys are updated before any person is deleted, so an interrupted merge leaves no
    dangling references and can be completed by rerunning it.
    """
    people = database.read("soc_people")
    documents = people.select("id", clean_document("document").alias("clean"))
    survivors = (
        documents.groupBy("clean")
        .agg(F.min("id").alias("survivor_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = checkpoint(
        lookup_join(documents, survivors, ["clean"], "inner")
        .filter("id != survivor_id")
        .select("id", "survivor_id")
    )
    if duplicates.isEmpty():
        return duplicates
    for table, fk_col in foreign_keys.items():
        remapped = lookup_join(
            database.read(table), duplicates.withColumnRenamed("id", fk_col), [fk_col]
        )
        remapped = remapped.withColumn(fk_col, F.coalesce("survivor_id", fk_col))
        database.replace(table, remapped.drop("survivor_id"))
    database.replace("soc_people", lookup_join(people, duplicates, ["id"], "left_anti"))
    return duplicates
