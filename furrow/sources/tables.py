"""Parquet tables with atomic, idempotent writes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow.functions.cells import quoted
from furrow.operators.dedup import dedup_in_clusters, dedup_keep_last
from furrow.operators.joins import lookup_join, union_all
from furrow.operators.sizing import KeyPartitioner
from furrow.session import MAX_METADATA_ROWS, create_empty_df, parquet_writer
from furrow.sources.files import Version, VersionStore, check_label

_APPEND = "append"
_FOLD = "fold"
_REPLACE = "replace"
_EMPTY = "empty"
_BUCKET = "_bucket"
_N_BUCKETS = 4096


class Table:
    """A versioned table made up of the latest overwrite plus all subsequent appends.

    ``schema`` applies until the first write. ``origin`` provides the initial rows, which allows
    a shallow clone of another table without rewriting its files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        origin: DataFrame | None = None,
    ):
        self._spark = spark
        self._path = path
        self._versions = VersionStore(spark, path)
        self._schema = schema
        self._origin = origin

    @property
    def schema(self) -> StructType | None:
        """The current schema, or None if none was declared and nothing has been written."""
        ddl = self._ddl(next(self._versions.published(), None))
        return ddl and _parse_ddl(ddl)

    @property
    def is_empty(self) -> bool:
        """True if there are no data files or origin to read. Does not count rows."""
        active_versions = self.parts()
        return not _non_empty_paths(active_versions) and not self._has_origin(
            active_versions
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes don't change the result."""
        active_versions = self.parts()
        ddl = self._ddl(active_versions[0] if active_versions else None)
        if ddl is None:
            raise FileNotFoundError(f"no table at {self._path}")
        paths = _non_empty_paths(active_versions)
        dfs = [self._spark.read.schema(ddl).parquet(*paths)] if paths else []
        if self._has_origin(active_versions):
            dfs.append(self._origin)
        return union_all(dfs) if dfs else create_empty_df(self._spark, _parse_ddl(ddl))

    def parts(self) -> list[Version]:
        """Return the versions in the current snapshot, newest first."""
        active_versions, start_number = [], inf
        for version in self._versions.published():
            if version.number < start_number:
                active_versions.append(version)
                _, start_number = _level_and_start(version)
            if start_number == 1 or not version.tag.startswith((_APPEND, _FOLD)):
                break
        return active_versions

    def has(self, label: str) -> bool:
        """Return whether an append with this label was committed since the last truncate."""
        return self._labelled(label) is not None

    def latest_label(self) -> str | None:
        latest_append = next(self._versions.published(f"{_APPEND}-*"), None)
        return latest_append and latest_append.tag.removeprefix(f"{_APPEND}-")

    def appended(self, label: str) -> DataFrame:
        """Return the rows appended with this label, or an empty DataFrame if there is no such append."""
        version = self._labelled(label)
        if version is None:
            return create_empty_df(self._spark, self.schema)
        return self._spark.read.schema(self._ddl(version)).parquet(version.path)

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df``, unless an append with the same label is already committed."""
        if not self.has(label):
            self._write(df, f"{_APPEND}-{label}")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(df, _REPLACE)

    def truncate(self) -> None:
        """Remove all rows and keep the schema."""
        with self._versions.draft(_EMPTY, self.read().schema.toDDL()):
            pass

    def _write(self, df: DataFrame, tag: str) -> None:
        with self._versions.draft(tag, df.schema.toNullable().toDDL()) as version:
            parquet_writer(df).save(version.path)

    def _has_origin(self, active_versions: Sequence[Version]) -> bool:
        return self._origin is not None and all(
            v.tag.startswith((_APPEND, _FOLD)) for v in active_versions
        )

    def _labelled(self, label: str) -> Version | None:
        check_label(label)
        latest_version = next(
            self._versions.published(f"{{{_EMPTY},{_APPEND}-{label}}}"), None
        )
        return (
            latest_version if latest_version and latest_version.tag != _EMPTY else None
        )

    def _ddl(self, version: Version | None) -> str | None:
        return self._versions.note(version) if version else self._schema


class CompactingTable(Table):
    """A table with tiered compaction, for unbounded streaming appends.

    Whenever ``fold_after`` versions accumulate at one level, they are compacted into one version at the
    next level. This keeps the number of active versions low and rewrites each row only once per level.

    If ``cluster_by`` SQL expressions are given, rows are sorted by their hash bucket. :meth:`near` then
    skips the row groups and pages that contain none of the requested buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        cluster_by: Sequence[str] = (),
        fold_after: int = 16,
    ):
        super().__init__(
            spark, path, f"{schema}, {_BUCKET} int" if cluster_by else schema
        )
        self._bucket = (
            f"int(pmod(xxhash64({', '.join(cluster_by)}), {_N_BUCKETS}))"
            if cluster_by
            else None
        )
        self._fold_after = fold_after

    def read(self) -> DataFrame:
        return super().read().drop(_BUCKET)

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df`` on ``cluster_by``, plus any others in the same hash buckets."""
        buckets = [
            bucket
            for (bucket,) in keys_df.selectExpr(self._bucket).distinct().collect()
        ]
        return (
            super()
            .read()
            .filter(f"{_BUCKET} IN ({', '.join(map(str, buckets)) or 'NULL'})")
            .drop(_BUCKET)
        )

    def append(self, df: DataFrame, label: str) -> None:
        if self._bucket:
            df = df.withColumn(_BUCKET, F.expr(self._bucket)).sortWithinPartitions(
                _BUCKET
            )
        super().append(df, label)
        while len(candidates := self.parts()[: self._fold_after]) == self._fold_after:
            level, start_number = _level_and_start(candidates[-1])
            if _level_and_start(candidates[0])[0] != level or not candidates[
                -1
            ].tag.startswith((_APPEND, _FOLD)):
                break
            combined_df = self._spark.read.schema(self._ddl(candidates[0])).parquet(
                *_non_empty_paths(candidates)
            )
            self._write(
                self._arranged(self._reduced(combined_df)),
                f"{_FOLD}-{level + 1}-{start_number}",
            )

    def _reduced(self, df: DataFrame) -> DataFrame:
        """Return the rows to retain during compaction. Subclasses may deduplicate or aggregate."""
        return df

    def _arranged(self, df: DataFrame) -> DataFrame:
        if not self._bucket:
            return df.hint("rebalance")
        salt = F.xxhash64(F.to_json(F.struct(*map(quoted, df.columns))))
        return df.repartitionByRange(F.col(_BUCKET), salt).sortWithinPartitions(_BUCKET)


def _level_and_start(version: Version) -> tuple[int, int]:
    """Return a version's compaction level and the first version number that it covers."""
    operation, *numbers = version.tag.split("-")
    return (
        (int(numbers[0]), int(numbers[1]))
        if operation == _FOLD
        else (0, version.number)
    )


def _non_empty_paths(versions: Sequence[Version]) -> list[str]:
    return [version.path for version in versions if version.tag != _EMPTY]


@lru_cache(maxsize=256)
def _parse_ddl(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def save_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df``, and read it back."""
    table = Table(df.sparkSession, path)
    table.replace(df)
    return table.read()


class KeyedTable:
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    A merge writes only its changes, and reads take the latest change for each key. The change log is a
    :class:`CompactingTable`, clustered by ``cluster_by``, which defaults to the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        cluster_by: Sequence[str] = (),
        fold_after: int = 16,
    ):
        schema = f"{schema}, _deleted boolean, _merge bigint"
        self._changes = _ChangeLog(
            keys, spark, path, schema, cluster_by or keys, fold_after
        )
        self._keys = list(keys)

    def read(self, *columns: str, matching: DataFrame | None = None) -> DataFrame:
        """Read the keys and ``columns``, or all columns if none are given.

        ``matching`` must contain at least the key columns that the table is clustered by. The result is
        semi-joined to it, and the scan is pruned to its hash buckets.
        """
        df = self._changes.read() if matching is None else self._changes.near(matching)
        if columns:
            df = df.select(*self._keys, *columns, "_deleted", "_merge")
        if matching is not None:
            df = lookup_join(
                df, matching.distinct(), matching.columns, "semi", nulls_equal=True
            )
        if len(self._changes.parts()) > 1:
            df = self._newest(df)
        return df.filter("NOT _deleted").drop("_deleted", "_merge")

    def merge(
        self, df: DataFrame, label: str, deleted: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deleted``. Keys must be unique across both inputs."""
        changes_df = df.withColumn("_deleted", F.lit(False))
        if deleted is not None:
            tombstones_df = deleted.select(*self._keys, F.lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        active_versions = self._changes.parts()
        sequence_number = F.lit(
            active_versions[0].number if active_versions else 0
        ).cast("bigint")
        self._changes.append(changes_df.withColumn("_merge", sequence_number), label)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return dedup_keep_last(changes_df, self._keys, ["_merge"])


class LatestRecordTable(KeyedTable):
    """A :class:`KeyedTable` in which a row is replaced only by one that is later by the ``order`` columns.

    ``cluster_by`` is a subset of the keys. Rows that share those values are stored and shuffled together.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        cluster_by: Sequence[str],
        order: Sequence[str],
    ):
        super().__init__(spark, path, schema, keys, cluster_by)
        self._columns = _parse_ddl(schema).names
        self._cluster_by = cluster_by
        self._order = order

    def advance(self, df: DataFrame, label: str) -> None:
        """Upsert the latest row of ``df`` for each key, unless the stored row is at least as recent.

        Incoming rows are compared with the stored ordering values in a single shuffle.
        """
        keys_df = df.select(*self._keys)
        stored_df = self._changes.near(keys_df).selectExpr(
            *self._keys, *self._order, "true AS _stored"
        )
        if keys_df.limit(MAX_METADATA_ROWS + 1).count() <= MAX_METADATA_ROWS:
            stored_df = lookup_join(
                stored_df,
                F.broadcast(keys_df.distinct()),
                self._keys,
                "semi",
                nulls_equal=True,
            )
        all_df = union_all(
            [df.selectExpr(*self._columns, "false AS _stored"), stored_df]
        )
        latest_df = dedup_in_clusters(
            all_df,
            self._keys,
            [*self._order, "_stored"],
            KeyPartitioner(all_df, self._cluster_by),
        )
        self.merge(latest_df.filter("NOT _stored").drop("_stored"), label)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return dedup_in_clusters(
            changes_df,
            self._keys,
            ["_merge"],
            KeyPartitioner(changes_df, self._cluster_by),
        )


class _ChangeLog(CompactingTable):
    """A change log whose compaction keeps only the latest change for each key."""

    def __init__(self, keys: Sequence[str], *args):
        super().__init__(*args)
        self._keys = keys

    def _reduced(self, df: DataFrame) -> DataFrame:
        return dedup_keep_last(df, self._keys, ["_merge"])


class SummedTable(CompactingTable):
    """Running totals by ``keys``. Appends contain deltas, so they never need to read the stored totals.

    Reads and compactions sum the deltas and drop the keys whose totals are all zero.
    An existing table with different columns is rejected, because its rows may not be deltas.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        fold_after: int = 16,
    ):
        super().__init__(spark, path, schema, fold_after=fold_after)
        self._keys = list(keys)
        if set(stored_columns := self.schema.names) != set(_parse_ddl(schema).names):
            raise ValueError(
                f"{path} holds another kind of table, with the columns {stored_columns}"
            )

    def read(self) -> DataFrame:
        return self._reduced(super().read())

    def append(self, df: DataFrame, label: str) -> None:
        super().append(self._reduced(df), label)

    def _reduced(self, df: DataFrame) -> DataFrame:
        measures = [
            field for field in _parse_ddl(self._schema) if field.name not in self._keys
        ]
        sum_exprs = (
            F.sum(quoted(field.name)).cast(field.dataType).alias(field.name)
            for field in measures
        )
        any_nonzero = " OR ".join(f"{quoted(field.name)} != 0" for field in measures)
        return df.groupBy(*map(quoted, self._keys)).agg(*sum_exprs).filter(any_nonzero)
