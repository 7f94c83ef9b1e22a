"""The staging area between translation and loading.

Each translation writes one run: the folders ``new``, ``updates`` and ``logs``, with a sub-folder
per table. Use Parquet for large volumes, and CSV for manual inspection and external tools.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Protocol
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow.functions.cells import literal, quoted
from furrow.functions.csv_text import parse_csv_record
from furrow.session import collect_metadata, measured, create_empty_df, parquet_writer
from furrow.sources.csv_files import (
    field_sql,
    parse_records,
    read_records,
    split_records,
    write_csv,
)
from furrow.sources.files import Folder, VersionStore

NEW, UPDATES, LOGS = "new", "updates", "logs"
STAGED_ORDER = ("file_name", "line_no")
RECORD_COLUMNS = (*STAGED_ORDER, "header", "malformed", "record_line")
LINES_SCHEMA = (
    "file_name string, line_no bigint, folder string, table_name string,"
    " header_line string, record_line string"
)


class Staging(ABC):
    """Read interface to staged records, used by the loader and the audits."""

    # Whether (``file_name``, ``line_no``) is guaranteed to be unique within a table.
    distinct_positions = False

    @abstractmethod
    def tables(self, folder: str) -> list[str]:
        """List the tables staged in ``folder``."""

    @abstractmethod
    def fields(self, folder: str, tables: Sequence[str]) -> dict[str, list[str]]:
        """Map each of ``tables`` that is staged in ``folder`` to the field names across all its files."""

    @abstractmethod
    def records(self, folder: str, table: str, fields: Sequence[str]) -> DataFrame:
        """Return one row per record, or an empty DataFrame if the table has no files.

        The columns are ``file_name``, ``line_no``, ``header`` (the source file's field names),
        ``malformed``, ``record_line`` and ``fields``. Empty strings are read as null.
        """

    @abstractmethod
    def table(self, folder: str, table: str) -> DataFrame:
        """Return all fields of the well-formed records in staged order, without metadata columns."""

    def well_formed(self, folder: str, table: str, fields: Sequence[str]) -> DataFrame:
        """Return the file name, line number and ``fields`` of the well-formed records."""
        valid_df = self.records(folder, table, fields).filter("NOT malformed")
        return valid_df.select(*STAGED_ORDER, *map(quoted, fields))


class StagedLines(Staging):
    """CSV records backed by a DataFrame with the schema :data:`LINES_SCHEMA`.

    The table filter is pushed down to the scan. Store the lines partitioned or sorted by table
    so that reading one table skips the data of the others.
    """

    def __init__(self, lines: DataFrame):
        self.lines = lines

    def tables(self, folder: str) -> list[str]:
        names_df = (
            self.lines.filter(F.col("folder") == folder).select("table_name").distinct()
        )
        return sorted(name for (name,) in collect_metadata(names_df, "staged tables"))

    def fields(self, folder: str, tables: Sequence[str]) -> dict[str, list[str]]:
        table_filter = (F.col("folder") == folder) & F.col("table_name").isin(*tables)
        headers_df = self.lines.filter(table_filter).select("table_name", "header_line")
        parsed_df = headers_df.distinct().select(
            "table_name", parse_csv_record("header_line")
        )
        fields_by_table = {}
        for table, names in sorted(
            collect_metadata(parsed_df, "distinct headers"), key=str
        ):
            fields_by_table.setdefault(table, {}).update(dict.fromkeys(names or ()))
        return {table: list(names) for table, names in fields_by_table.items()}

    def records(self, folder: str, table: str, fields: Sequence[str]) -> DataFrame:
        return parse_records(self._of(folder, table), fields)

    def table(self, folder: str, table: str) -> DataFrame:
        valid_df = (
            split_records(self._of(folder, table))
            .filter("NOT malformed")
            .orderBy(*STAGED_ORDER)
        )
        return valid_df.selectExpr(*map(field_sql, self.fields(folder, [table])[table]))

    def _of(self, folder: str, table: str) -> DataFrame:
        lines_df = self.lines.filter(
            f"folder = {literal(folder)} AND table_name = {literal(table)}"
        )
        return lines_df.drop("folder", "table_name")

    def cells(self) -> DataFrame:
        """Explode each record into one row per field. A malformed record yields one row of nulls."""
        return split_records(self.lines).selectExpr(
            "file_name",
            "inline_outer(arrays_zip(header, field_values)) AS (field_name, field_value)",
        )


class Sink(Protocol):
    """Destination for a translation's output tables and logs."""

    spark: SparkSession

    def write(self, folder: str, table: str, df: DataFrame) -> None: ...


class StagingRun(Staging):
    """The output directory of a single translation run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    @abstractmethod
    def write(self, folder: str, table: str, df: DataFrame) -> None:
        """Write a table once. Reading its files in name order preserves the row order of ``df``."""

    def tables(self, folder: str) -> list[str]:
        return sorted(
            {
                path.rpartition("/")[2].removesuffix(".csv")
                for path in self._folder.matching(f"{folder}/*")
            }
        )


class ParquetRun(StagingRun):
    """A run staged as Parquet. Column types are preserved, so loading needs no parsing."""

    distinct_positions = True

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._schemas: dict[str, StructType] = {}

    def write(self, folder: str, table: str, df: DataFrame) -> None:
        parquet_writer(df).save(f"{self.path}/{folder}/{table}")
        self._schemas[f"{folder}/{table}"] = df.schema

    def read(self, folder: str, table: str) -> DataFrame:
        """Read the table exactly as it was written."""
        relative_path = f"{folder}/{table}"
        return self.spark.read.schema(self._schema(relative_path)).parquet(
            f"{self.path}/{relative_path}"
        )

    def fields(self, folder: str, tables: Sequence[str]) -> dict[str, list[str]]:
        staged_tables = self.tables(folder)
        matched_tables = (table for table in tables if table in staged_tables)
        return {
            table: self._schema(f"{folder}/{table}").names for table in matched_tables
        }

    def records(self, folder: str, table: str, fields: Sequence[str]) -> DataFrame:
        if not any(self._folder.matching(f"{folder}/{table}")):
            return StagedLines(create_empty_df(self.spark, LINES_SCHEMA)).records(
                folder, table, fields
            )
        df = self.read(folder, table)
        column_exprs = {
            name: (
                f"nullif({quoted(name)}, '')" if data_type == "string" else quoted(name)
            )
            for name, data_type in df.dtypes
        }
        return df.selectExpr(
            f"{literal(f'{folder}/{table}/')} || _metadata.file_name AS file_name",
            "_metadata.row_index + 2 AS line_no",
            f"array({', '.join(map(literal, df.columns))}) AS header",
            "false AS malformed",
            "string(NULL) AS record_line",
            *(
                f"{column_exprs.get(name, 'string(NULL)')} AS {quoted(name)}"
                for name in fields
            ),
        )

    def table(self, folder: str, table: str) -> DataFrame:
        return self.read(folder, table).orderBy(
            "_metadata.file_name", "_metadata.row_index"
        )

    def _schema(self, relative_path: str) -> StructType:
        if relative_path not in self._schemas:
            self._schemas[relative_path] = self.spark.read.parquet(
                f"{self.path}/{relative_path}"
            ).schema
        return self._schemas[relative_path]


class CsvRun(StagingRun):
    """A run staged as CSV. Also reads manually staged ``new/<table>/*.csv`` or ``new/<table>.csv``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._scans: dict[tuple[str, str], StagedLines] = {}
        self._fields: dict[tuple[str, str], list[str] | None] = {}

    def write(self, folder: str, table: str, df: DataFrame) -> None:
        write_csv(df, f"{self.path}/{folder}/{table}")

    def scan(
        self, folders: Sequence[str] = (NEW, UPDATES), tables: Sequence[str] = ("*",)
    ) -> StagedLines:
        """Read the files of some or all tables in one pass."""
        paths = self._paths(folders, tables)
        if not paths:
            return StagedLines(create_empty_df(self.spark, LINES_SCHEMA))
        depth = urlparse(paths[0]).path.count("/") - 2
        run_prefix_pattern = rf"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/"
        return StagedLines(
            read_records(self.spark, paths)
            .withColumn("file_name", F.regexp_replace("path", run_prefix_pattern, ""))
            .select(
                "file_name",
                "line_no",
                F.substring_index("file_name", "/", 1).alias("folder"),
                F.regexp_extract("file_name", r"/(.+?)(/|\.csv\z)", 1).alias(
                    "table_name"
                ),
                "header_line",
                "record_line",
            )
        )

    def fields(self, folder: str, tables: Sequence[str]) -> dict[str, list[str]]:
        """Return each table's fields, materializing the records by table so files are read only once."""
        if uncached_tables := [
            table for table in tables if (folder, table) not in self._fields
        ]:
            lines = StagedLines(
                measured(
                    self.scan([folder], uncached_tables).lines,
                    partition_by=["table_name"],
                )
            )
            fields_by_table = lines.fields(folder, uncached_tables)
            self._scans.update({(folder, table): lines for table in uncached_tables})
            self._fields.update(
                {
                    (folder, table): fields_by_table.get(table)
                    for table in uncached_tables
                }
            )
        return {
            table: names
            for table in tables
            if (names := self._fields[folder, table]) is not None
        }

    def records(self, folder: str, table: str, fields: Sequence[str]) -> DataFrame:
        return self._lines(folder, table).records(folder, table, fields)

    def table(self, folder: str, table: str) -> DataFrame:
        return self._lines(folder, table).table(folder, table)

    def _lines(self, folder: str, table: str) -> StagedLines:
        if (folder, table) not in self._scans:
            self._scans[folder, table] = self.scan([folder], [table])
        return self._scans[folder, table]

    def _paths(self, folders: Sequence[str], tables: Sequence[str]) -> list[str]:
        table_globs = ",".join(f"{table},{table}.csv" for table in tables)
        return list(self._folder.matching(f"{{{','.join(folders)}}}/{{{table_globs}}}"))


_RUN_TYPES = {"parquet": ParquetRun, "csv": CsvRun}


class StagingArea:
    """Versioned staging runs under one output directory. Readers see the latest committed run.

    Before the first run, reads fall back to ``origin``, or else to unversioned CSV files in the directory.
    """

    def __init__(self, spark: SparkSession, path: str, origin: Staging | None = None):
        self._spark = spark
        self._path = path
        self._origin = origin
        self._versions = VersionStore(spark, path)

    @contextmanager
    def new_run(self, file_format: str = "parquet") -> Iterator[StagingRun]:
        """Yield a new run that supersedes all staged data if the block exits without an error."""
        run_type = _RUN_TYPES[file_format]
        with self._versions.draft(file_format) as version:
            yield run_type(self._spark, version.path)

    def current(self) -> Staging:
        """Return the latest committed run, or the initial staged data if there is none."""
        for version in self._versions.published():
            return _RUN_TYPES[version.tag](self._spark, version.path)
        return self._origin or CsvRun(self._spark, self._path)
