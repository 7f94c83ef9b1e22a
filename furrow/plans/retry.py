"""Export a load's rejected records as CSV for manual correction, and reload the corrected files.

A reject file has a column for each staged field, with references as staged, plus these metadata columns:

=====================  ======================================================================
``source_file``        the staged file that the record came from
``source_line``        its line number in that file; together they preserve the load order
``error``              the rejection reason
``error_field``        the field that caused the rejection
``source_header``      the header of the staged file
``malformed_record``   the raw text of a malformed record, to be corrected in place
=====================  ======================================================================
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.cells import literal, quoted
from furrow.operators.conforming import MALFORMED
from furrow.plans.load import Load
from furrow.session import run_concurrently
from furrow.sources.csv_files import parse_records
from furrow.sources.staging import (
    NEW,
    RECORD_COLUMNS,
    STAGED_ORDER,
    Staging,
    StagingArea,
    StagingRun,
)

_REJECT_METADATA_COLUMNS = {
    "source_file": "file_name",
    "source_line": "line_no",
    "error": "error_text",
    "error_field": "field_name",
    "source_header": "array_join(header, ',')",
    "malformed_record": f"if(error_text = '{MALFORMED}', record_line, NULL)",
}


def export_rejects(load: Load, folder: str) -> StagingRun:
    """Write a completed load's rejects as a new staging run in ``folder``, under ``new/<table>``."""
    fields_by_table = load.staging.fields(NEW, load.order)

    def write_table_rejects(table: str) -> None:
        field_names = dict.fromkeys(
            [
                *fields_by_table[table],
                *(rule.field_name for rule in load.rules.dependencies(table)),
            ]
        )
        rejects_df = load.rejects([table]).sortWithinPartitions(*STAGED_ORDER)
        field_exprs = (
            f"fields[{literal(name)}] AS {quoted(name)}" for name in field_names
        )
        run.write(
            NEW,
            table,
            rejects_df.selectExpr(
                *field_exprs,
                *(
                    f"{expr} AS {name}"
                    for name, expr in _REJECT_METADATA_COLUMNS.items()
                ),
            ),
        )

    with StagingArea(load.spark, folder).new_run("csv") as run:
        run_concurrently(load.spark, write_table_rejects, fields_by_table)
    return run


def retry_rejects(load: Load, folder: str, load_id: str) -> Load:
    """Load the reject files in ``folder`` with the configuration of ``load`` and a new ``load_id``.

    Records that fail again are written back to ``folder`` as a new staging run.
    """
    retry_load = replace(
        load,
        staging=RejectFiles(StagingArea(load.spark, folder).current()),
        load_id=load_id,
    )
    retry_load.run()
    export_rejects(retry_load, folder)
    return retry_load


class RejectFiles(Staging):
    """Adapter that reads reject files as staged records."""

    def __init__(self, files: Staging):
        self._files = files

    def tables(self, folder: str) -> list[str]:
        return self._files.tables(folder)

    def fields(self, folder: str, tables: Sequence[str]) -> dict[str, list[str]]:
        fields_by_table = self._files.fields(folder, tables)
        return {
            table: [name for name in names if name not in _REJECT_METADATA_COLUMNS]
            for table, names in fields_by_table.items()
        }

    def table(self, folder: str, table: str) -> DataFrame:
        records_df = self.well_formed(
            folder, table, self.fields(folder, [table])[table]
        )
        return records_df.orderBy(*STAGED_ORDER).drop(*STAGED_ORDER)

    def records(self, folder: str, table: str, fields: Sequence[str]) -> DataFrame:
        """Read rejected records, restoring their original file name and line number.

        Rows that were corrupted by an edit or lack source metadata keep their position in the reject file.
        """
        has_origin = (
            "source_file IS NOT NULL AND try_cast(source_line AS bigint) IS NOT NULL"
        )
        records_df = self._files.records(
            folder, table, [*fields, *_REJECT_METADATA_COLUMNS]
        ).withColumns(
            {
                "file_name": F.expr(f"if({has_origin}, source_file, file_name)"),
                "line_no": F.expr(
                    f"if({has_origin}, try_cast(source_line AS bigint), line_no)"
                ),
            }
        )
        was_malformed = F.col("error").eqNullSafe(MALFORMED)
        raw_records_df = records_df.filter(was_malformed).selectExpr(
            *STAGED_ORDER,
            "source_header AS header_line",
            "coalesce(malformed_record, '') AS record_line",
        )
        # A field missing from the original record stays out of the header unless it has been filled in.
        populated_fields_sql = ", ".join(
            f"if({quoted(name)} IS NULL, NULL, {literal(name)})" for name in fields
        )
        header_expr = f"coalesce(array_union(split(source_header, ','), array_compact(array({populated_fields_sql}))), header)"
        edited_df = records_df.filter(~was_malformed).withColumn(
            "header", F.expr(header_expr)
        )
        return edited_df.select(*RECORD_COLUMNS, *map(quoted, fields)).unionByName(
            parse_records(raw_records_df, fields)
        )
