"""Preview the changes in staged updates before they are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.dedup import dedup_keep_last
from furrow.operators.joins import lookup_join
from furrow.sources.database import Database
from furrow.sources.staging import STAGED_ORDER, UPDATES, Staging

_COMPARED_FIELDS = ("name", "last_name", "sex", "phone", "birth_year", "municipality")


def diff_staged_people(staging: Staging, database: Database) -> DataFrame:
    """Return one row per stored person and changed field, using the latest update per ``document``.

    Fields missing from the update's file are not compared, and ``''`` is treated as null.
    """
    records = staging.records(UPDATES, "soc_people", ["document", *_COMPARED_FIELDS])
    latest_updates = dedup_keep_last(
        records.filter("document IS NOT NULL").select(
            "document",
            *STAGED_ORDER,
            "header",
            F.struct(*_COMPARED_FIELDS).alias("staged"),
        ),
        ["document"],
        STAGED_ORDER,
    )
    municipalities = database.read("con_municipalities").selectExpr(
        "id AS town", "name AS municipality"
    )
    people = database.read("soc_people").withColumnRenamed("municipality", "town")
    joined = lookup_join(
        lookup_join(people, latest_updates, ["document"], "inner"),
        municipalities,
        ["town"],
    )
    field_structs = ", ".join(
        f"('{name}' AS field_name, nullif(string({name}), '') AS old, staged.{name} AS new)"
        for name in _COMPARED_FIELDS
    )
    return (
        joined.selectExpr("id", "document", "header", f"inline(array({field_structs}))")
        .filter("array_contains(header, field_name) AND NOT old <=> new")
        .selectExpr(
            "id AS person_id",
            "field_name",
            "document",
            "old AS old_value",
            "new AS new_value",
            "CASE WHEN old IS NULL THEN 'filled' WHEN new IS NULL THEN 'cleared' ELSE 'changed' END"
            " AS change_kind",
        )
    )
