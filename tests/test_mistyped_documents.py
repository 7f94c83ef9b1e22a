"""Tests for matching document numbers that differ by one digit. All document numbers are synthetic."""

from furrow.matching.documents import find_one_digit_matches
from tests.support.plans import get_query_plan
from tests.support.tables import assert_same_rows


def test_masked_document_join_avoids_broadcast_and_scales_partitions(spark):
    people = spark.range(100, 500).selectExpr("id", "repeat(string(id), 2) AS document")
    visits = spark.sql(
        "SELECT explode(array('123923', '123923', '124124', '0123123', NULL)) AS farmer_doc"
    )
    assert "Broadcast" not in get_query_plan(find_one_digit_matches(visits, people))
    matches = find_one_digit_matches(visits, people, rows_per_task=100)
    assert matches.rdd.getNumPartitions() >= 40
    assert_same_rows(matches, [("123923", "123123", 4, 123, 2)])
