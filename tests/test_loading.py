"""Hand-computed test cases for loading into Parquet tables and an in-process relational database."""

import uuid
from dataclasses import replace
from datetime import datetime

import pytest
from furrow.dataset import RUN_TIME, Dataset
from furrow.matching.duplicates import merge_people
from furrow.plans.upsert import upsert_staged
from furrow.sources.tables import Table
from tests.support.made import additional_rule, dependency_rule, sheet, staged
from tests.support.tables import assert_same_rows, collect_rows

NOW = datetime(2024, 3, 10, 2, 30)
SCHEMAS = {
    "owners": "id bigint, name string",
    "pets": (
        "id bigint, owner bigint, name string, note string, age int,"
        " enable int, created timestamp_ntz, updated timestamp_ntz"
    ),
}
RULES = [
    dependency_rule("pets", "owner", "owners", "name"),
    additional_rule("pets", "register_date"),
    additional_rule("pets", "has_enable"),
]
FILES = {
    "new/owners/1.csv": ["name", "Bo", "Ann"],
    "new/pets/1.csv": [
        "owner,name,age",
        "Ann,Rex,3",
        "Bo,,",
        "Cy,Tom,1",
        ",Mia,2",
        "Ann,Kit,old",
        "x",
    ],
    "updates/pets/1.csv": ["owner,name", "Ann,Never"],
}
LOADED_PETS = [
    (1, 7, "Rex", "", 3, 1, NOW, NOW),
    (2, 9, "Rex", "", 3, 1, NOW, NOW),
    (3, 8, None, "", None, 1, NOW, NOW),
]


def test_upsert_is_idempotent(spark, awkward, tmp_path):
    data = Dataset(spark, awkward.folder)
    database = data.database()
    log_path = str(tmp_path)
    results = []
    # Synthetic document and phone numbers.
    records = ["document,phone", "1000000001,555", "42,556", ",557", "1,2,3"]
    staging = staged(spark, {"updates/soc_people/1.csv": records})
    for run_time in (RUN_TIME, NOW):
        upsert_staged(
            staging, database, "soc_people", "document", ["phone"], run_time, log_path
        )
        results.append(database.read("soc_people"))
    assert_same_rows(results[0], collect_rows(results[1]))
    unchanged = data.table("soc_people").drop("phone", "updated")
    assert unchanged.exceptAll(results[1].drop("phone", "updated")).isEmpty()
    logged_errors = Table(spark, log_path).read().select("error_text").distinct()
    assert_same_rows(logged_errors, [("Malformed record",), ("Missing document",)])


def test_merge_people_preserves_farms_and_is_idempotent(spark, awkward):
    database = Dataset(spark, awkward.folder).database()
    n_removed = merge_people(database).count()
    assert n_removed == 2
    assert database.read("soc_people").count() == len(awkward["soc_people"]) - n_removed
    assert database.read("far_farms").count() == len(awkward["far_farms"])
    assert merge_people(database).isEmpty()
