"""The target database interface and its Parquet implementation."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow.schema import LOAD_ORDER, TABLE_SCHEMAS
from furrow.sources.tables import Table


class Database(ABC):
    """The database interface used by jobs. Each target table has a numeric ``id`` and a single writer."""

    spark: SparkSession

    @abstractmethod
    def schema(self, table: str) -> StructType | None:
        """Return the table's schema, or None if the table does not exist."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def append(self, table: str, df: DataFrame, label: str) -> None:
        """Append ``df`` idempotently: each row is written exactly once across retries with the same ``label``."""

    @abstractmethod
    def has(self, table: str, label: str) -> bool:
        """Return whether an append with this label has completed since the table was last truncated."""

    @abstractmethod
    def truncate(self, table: str) -> None:
        """Delete all rows from the table, keeping its schema."""

    def resume(self, table: str, label: str) -> bool:
        """Resume an interrupted append with this label and return whether it is now complete."""
        return self.has(table, label)

    def generates_ids(self, table: str) -> bool:
        """Return whether the table generates its own ids, using the incoming ``id`` only for ordering."""
        return False

    def highest_id(self, table: str) -> int:
        """Return the high-water mark after which new ids are assigned, or 0 for an empty table."""
        return self.read(table).agg(F.max("id")).first()[0] or 0


class ParquetDatabase(Database):
    """A database stored as a directory with one :class:`~furrow.sources.tables.Table` per table.

    ``schemas`` declares the tables that exist before any write. ``origin`` returns a table's
    initial rows or None; passing it makes this a copy-on-write clone of another database.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schemas: Mapping[str, str] = TABLE_SCHEMAS,
        origin: Callable[[str], DataFrame | None] = lambda table: None,
    ):
        self.spark = spark
        self.path = path
        self._schemas = schemas
        self._origin = origin

    def schema(self, table: str) -> StructType | None:
        return self._table(table).schema

    def read(self, table: str) -> DataFrame:
        return self._table(table, self._origin(table)).read()

    def append(self, table: str, df: DataFrame, label: str) -> None:
        self._table(table).append(df, label)

    def has(self, table: str, label: str) -> bool:
        return self._table(table).has(label)

    def truncate(self, table: str) -> None:
        self._table(table).truncate()

    def highest_id(self, table: str) -> int:
        return (
            0
            if self._table(table, self._origin(table)).is_empty
            else super().highest_id(table)
        )

    def appended(self, table: str, label: str) -> DataFrame:
        """Return the rows appended to the table by the load with this label."""
        return self._table(table).appended(label)

    def replace(self, table: str, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``. An interruption leaves either the old or the new version."""
        self._table(table).replace(df)

    def _table(self, name: str, origin: DataFrame | None = None) -> Table:
        return Table(self.spark, f"{self.path}/{name}", self._schemas.get(name), origin)


def reset_tables(database: Database, load_order: Sequence[str] = LOAD_ORDER) -> None:
    """Truncate the target tables, children first, so that ids restart at 1."""
    for table in reversed(load_order):
        database.truncate(table)
