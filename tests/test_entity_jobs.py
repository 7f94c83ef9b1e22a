"""Tests comparing the entity jobs with a row-by-row reference implementation."""

from collections import Counter

import pytest

from furrow.audits.queries import rule_impact_report
from tests.support import brute_force as model
from tests.support.tables import assert_same_rows

PERSON = ("name", "last_name", "sex", "phone", "birth_year", "municipality", "origin")


@pytest.fixture(scope="module")
def rows(tables):
    return list(
        model.entity_rows(
            tables, model.get_sheets(tables), model.build_database(tables)
        )
    )


@pytest.fixture(scope="module")
def people(rows):
    return [row for row in rows if row["table"] == "soc_people"]


def test_rule_impact_report_matches_reference(spark, tables):
    impact_counts = Counter()
    list(
        model.entity_rows(
            tables,
            model.get_sheets(tables),
            model.build_database(tables),
            impact_counts,
        )
    )
    expected = []
    for rule in model.rules(tables, "transformations") + model.rules(
        tables, "validations"
    ):
        affected = impact_counts[rule["rule_no"], True]
        unaffected = impact_counts[rule["rule_no"], False]
        if rule["table_name"] != "survey":
            expected.append(
                (
                    rule["rule_no"],
                    rule["table_name"],
                    rule["rule_type"],
                    affected + unaffected,
                    affected,
                )
            )
    assert_same_rows(rule_impact_report(spark, tables.folder), expected)
