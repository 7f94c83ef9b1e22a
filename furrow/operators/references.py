"""Resolve foreign keys from natural keys in staging to database ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.casts import stringify_columns
from furrow.functions.cells import column, quoted
from furrow.operators.joins import lookup_join
from furrow.operators.sizing import (
    hash_bucket,
    count_rows_per_bucket,
    get_shuffle_partitions,
)
from furrow.rules import Rule
from furrow.session import MAX_METADATA_ROWS, collect_metadata, fits_broadcast
from furrow.sources.database import Database

# Approximate size of keys in a hash table relative to their size in compressed files.
_KEY_EXPANSION = 16
# Maximum parent rows per task in a hash join, since the hash table cannot spill to disk.
_HASHED_ROWS_PER_TASK = 1_200_000


def check_dependency(database: Database, rule: Rule) -> None:
    """Raise if the referencing or referenced column is missing from the database."""
    for table, field in [
        (rule.table_name, rule.field_name),
        (rule.ref_table, rule.ref_field),
    ]:
        schema = database.schema(table)
        if schema is None or field not in schema.names:
            raise rule.error(f"the database has no column {table}.{field}")


def read_parent_keys(database: Database, rule: Rule) -> DataFrame:
    """Read ``id`` and ``natural_key`` (as a string) from the referenced table."""
    parents = database.read(rule.ref_table)
    keys = parents.selectExpr("id", f"{quoted(rule.ref_field)} AS natural_key")
    return stringify_columns(keys, ["natural_key"])


def parent_id_column(rule: Rule) -> str:
    """Return the name of the parent id column that :func:`resolve_foreign_keys` adds for ``rule``."""
    return f"_parent_of_rule_{rule.rule_no}"


def resolve_foreign_keys(
    records: DataFrame,
    dependencies: Sequence[Rule],
    database: Database,
    parents_per_task: int = 100_000,
) -> DataFrame:
    """Add the parent id for each dependency, with one row per match and null if unmatched."""
    for rule in dependencies:
        key = rule.field_name
        parent_id = parent_id_column(rule)
        parents = (
            read_parent_keys(database, rule)
            .filter("natural_key IS NOT NULL")
            .toDF(parent_id, key)
        )
        records = _join_parents(
            stringify_columns(records, [key]), parents, parents_per_task
        )
    return records


def _join_parents(
    records: DataFrame, parents: DataFrame, parents_per_task: int
) -> DataFrame:
    """Left join to ``parents``, salting its skewed keys because Spark only handles skew in ``records``."""
    parent_id, key = parents.columns
    if fits_broadcast(parents, _KEY_EXPANSION):
        return lookup_join(records, parents, [key])
    bucket_sizes = count_rows_per_bucket(parents, [key])
    skewed_buckets = [
        bucket
        for bucket, size in enumerate(bucket_sizes)
        if size >= 2 * parents_per_task
    ]
    candidates = parents.filter(hash_bucket([key]).isin(skewed_buckets))
    salt_counts = candidates.groupBy(quoted(key)).agg(
        F.floor(F.count("*") / parents_per_task).alias("n")
    )
    skewed_keys = skewed_buckets and collect_metadata(
        salt_counts.filter("n > 1"), "parent keys that very many rows share"
    )
    if sum(bucket_sizes) > MAX_METADATA_ROWS:
        # Prefer a hash join, which streams the records; a sort-merge join would sort and spill them.
        fits_hash_join = sum(
            bucket_sizes
        ) <= _HASHED_ROWS_PER_TASK * get_shuffle_partitions(parents.sparkSession)
        parents = parents.hint("shuffle_hash" if fits_hash_join else "merge")
    if not skewed_keys:
        return lookup_join(records, parents, [key])
    salt_count_map = F.create_map(
        *(F.lit(value) for row in skewed_keys for value in row)
    )
    n_salts = F.coalesce(F.try_element_at(salt_count_map, column(key)), F.lit(1))
    joined = lookup_join(
        records.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))),
        parents.withColumn("_salt", F.pmod(F.xxhash64(parent_id), n_salts)),
        [key, "_salt"],
    )
    return joined.filter(F.isnotnull(parent_id) | (n_salts == 1)).drop("_salt")


def find_ambiguous_references(
    records: DataFrame, rule: Rule, database: Database
) -> DataFrame:
    """Return the ``natural_key`` values referenced by ``records`` that match multiple parents."""
    duplicate_keys = (
        read_parent_keys(database, rule)
        .groupBy("natural_key")
        .count()
        .filter("count > 1")
    )
    referenced_keys = stringify_columns(
        records.selectExpr(f"{quoted(rule.field_name)} AS natural_key")
    ).distinct()
    return referenced_keys.join(duplicate_keys, "natural_key", "left_semi")
