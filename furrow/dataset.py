"""A directory of Parquet tables containing all inputs for a job."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.form import Question, build_form_catalog, survey_questions
from furrow.rules import RuleBook
from furrow.schema import (
    APPLICATIONS,
    PLACE_TABLES,
    PLOTS,
    SHEET_PARENTS,
    TABLE_SCHEMAS,
    VISITS,
)
from furrow.session import scratch_folder
from furrow.sources.database import ParquetDatabase
from furrow.sources.files import Folder
from furrow.sources.staging import LINES_SCHEMA, StagedLines

# Fixed timestamp for rows written by dataset jobs, so that results are reproducible.
RUN_TIME = datetime(2025, 1, 1)

_SCHEMAS = {
    **TABLE_SCHEMAS,
    "con_places": "id bigint, table_name string, parent bigint, name string",
    "staged_lines": LINES_SCHEMA,
    "rule_sheets": (
        "rule_no bigint, sheet string, table_name string, role_no int, field_name string,"
        " rule_type string, match_text string, argument string, only_if string, units string,"
        " message string, ref_table string, ref_field string"
    ),
}


class Dataset:
    """Export sheets, rules, staged records and a database snapshot, stored as ``<name>.parquet``.

    The directory is treated as read-only, and only the tables that a job reads need to exist.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.sheets = _LazySheets(self)

    def table(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(_SCHEMAS[name])
            if name in _SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    @property
    def visits(self) -> DataFrame:
        return self.sheets[VISITS]

    @property
    def plots(self) -> DataFrame:
        return self.sheets[PLOTS]

    @property
    def applications(self) -> DataFrame:
        return self.sheets[APPLICATIONS]

    @cached_property
    def rules(self) -> RuleBook:
        return RuleBook.from_table(self.table("rule_sheets"))

    @cached_property
    def staging(self) -> StagedLines:
        return StagedLines(self.table("staged_lines"))

    def questions(
        self, sheets: tuple[str, ...] = (PLOTS, APPLICATIONS)
    ) -> list[Question]:
        """Return the survey questions that have an answer column in ``sheets``."""
        catalog_df = build_form_catalog(
            self.table("frm_blocks"), self.table("frm_questions")
        )
        return survey_questions(
            catalog_df, {name: self.sheets[name].columns for name in sheets}
        )

    def stored(self, table_name: str) -> DataFrame | None:
        """Read a table from the database snapshot, or return None if its file does not exist."""
        if table_name in PLACE_TABLES:
            return (
                self.table("con_places")
                .filter(F.col("table_name") == table_name)
                .drop("table_name")
            )
        exists = any(Folder(self.spark, self.folder).matching(f"{table_name}.parquet"))
        return self.table(table_name) if exists else None

    def database(self, path: str | None = None) -> ParquetDatabase:
        """Return a writable copy of the snapshot at ``path`` (default: a new scratch directory)."""
        path = path or scratch_folder(self.spark, "database")
        return ParquetDatabase(self.spark, path, origin=self.stored)


class _LazySheets(Mapping):
    """Mapping of export sheet names to DataFrames, each loaded on first access."""

    def __init__(self, dataset: Dataset):
        self._dataset = dataset
        self._opened: dict[str, DataFrame] = {}
        self._opening = {name: Lock() for name in SHEET_PARENTS}

    def __getitem__(self, name: str) -> DataFrame:
        with self._opening[name]:
            if name not in self._opened:
                self._opened[name] = self._dataset.table(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SHEET_PARENTS)

    def __len__(self) -> int:
        return len(SHEET_PARENTS)
