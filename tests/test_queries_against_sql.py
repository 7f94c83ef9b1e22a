"""Tests that queries expressible in SQL match DuckDB's results on the same tables."""

import pytest
from pyspark.sql import functions as F
from furrow.matching import queries as matching
from furrow.plans import survey_queries
from furrow.plans import sql as plans_sql
from tests.support.tables import assert_matches_sql


def test_combined_answers_match_reference_sql(spark, tables):
    answers = survey_queries.combined_answers(spark, tables.folder).withColumns(
        {
            "fixed_value": F.expr("if(fixed_units = '', fixed_value, NULL)"),
            "converted": F.expr("double(if(fixed_units = '', NULL, fixed_value))"),
        }
    )
    assert_matches_sql(answers, tables, plans_sql.COMBINED_ANSWERS)
