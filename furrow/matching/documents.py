"""Match the identity documents in an export against stored people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.cells import clean_document, normalize_key
from furrow.operators.joins import lookup_join
from furrow.operators.membership import probe_bloom_filter
from furrow.operators.sizing import compute_num_partitions
from furrow.schema import EXPORT_ORDER

_MAX_DIGITS = 10


def match_by_normalized_key(visits: DataFrame, people: DataFrame) -> DataFrame:
    """Return each visit row's normalized farmer document and the lowest matching person id."""
    person_lookup = (
        people.groupBy(normalize_key("document").alias("key_text"))
        .agg(F.min("id").alias("person_id"))
        .withColumn("person_id", F.expr("if(key_text = '', NULL, person_id)"))
    )
    visit_keys = visits.select(
        *EXPORT_ORDER, normalize_key("farmer_doc").alias("key_text")
    )
    return lookup_join(visit_keys, person_lookup, ["key_text"])


def find_one_digit_matches(
    visits: DataFrame, people: DataFrame, rows_per_task: int = 500_000
) -> DataFrame:
    """Pair each unmatched farmer document with every stored document that differs by one digit.

    The join key is the document with one digit masked, so at most ten documents share a key.
    Spark's size estimates ignore the row fan-out from masking, so neither side is broadcast and
    the partition count is chosen to give each task at most about ``rows_per_task`` masked documents.
    """
    n_partitions = compute_num_partitions(
        visits.sparkSession,
        _MAX_DIGITS * (visits.count() + people.count()),
        rows_per_task,
    )
    visit_docs = visits.groupBy(
        clean_document("farmer_doc").alias("typed_document")
    ).agg(F.count("*").alias("n_rows"))
    stored_docs = people.groupBy(
        clean_document("document").alias("stored_document")
    ).agg(F.min("id").alias("person_id"))
    unmatched_docs = visit_docs.join(
        stored_docs.hint("merge"),
        F.expr("typed_document = stored_document"),
        "left_anti",
    )

    def explode_masked_keys(df: DataFrame, document_col: str) -> DataFrame:
        exploded = df.selectExpr(
            "*", f"explode(sequence(1, length({document_col}))) AS digit_no"
        )
        exploded = exploded.withColumn(
            "masked", F.overlay(document_col, F.lit("*"), "digit_no")
        )
        return exploded.repartition(n_partitions, "masked", "digit_no").hint("merge")

    return (
        explode_masked_keys(unmatched_docs, "typed_document")
        .join(
            explode_masked_keys(stored_docs, "stored_document"), ["masked", "digit_no"]
        )
        .select("typed_document", "stored_document", "digit_no", "person_id", "n_rows")
    )


def screen_documents(visits: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag whether each distinct cleaned farmer or technician document may be in ``bloom_filter``."""
    document_array = F.array(clean_document("farmer_doc"), clean_document("tech_doc"))
    documents = visits.select(F.explode(document_array).alias("document")).filter(
        "document IS NOT NULL"
    )
    document_counts = documents.groupBy("document").agg(F.count("*").alias("n_cells"))
    return probe_bloom_filter(document_counts, "document", bloom_filter, "maybe_stored")
