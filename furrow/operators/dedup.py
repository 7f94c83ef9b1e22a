"""Deduplicate rows by key.

These operators use aggregations, so each task deduplicates before the shuffle and hot keys do not
cause skew. Only groups known to fit in one task are shuffled without partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.cells import quoted
from furrow.operators.sizing import KeyPartitioner
from furrow.schema import EXPORT_ORDER


def dedup_keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the last row per key, ordered by the SQL expressions in ``order``.

    Null keys compare equal, and nulls sort first.
    """
    return _select_row_per_key("max_by", df, keys, order, df.columns)


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by the SQL expressions in ``order``."""
    return _select_row_per_key("min_by", df, keys, order, df.columns)


def dedup_in_clusters(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    partitioner: KeyPartitioner,
) -> DataFrame:
    """Deduplicate like :func:`dedup_keep_last`, with ``partitioner`` clustering on a subset of ``keys``.

    Rows in a cluster are shuffled together, so their shared values compress well.
    """
    deduped = _select_row_per_key(
        "max_by", partitioner.together(df), keys, order, df.columns, partitioner.keys
    )
    return (
        deduped.unionByName(dedup_keep_last(partitioner.rest(df), keys, order))
        if partitioner.crowded
        else deduped
    )


def get_latest_rows(sheet: DataFrame, *columns: str | Column) -> DataFrame:
    """Return ``row_key`` and ``columns`` from the latest export of each sheet row.

    ``columns`` are evaluated before the shuffle, so pass the derived expressions you need rather
    than their source columns.
    """
    df = sheet.select("row_key", *columns, F.struct(*EXPORT_ORDER).alias("_exported"))
    return _select_row_per_key(
        "max_by", df, ["row_key"], ["_exported"], df.columns[:-1]
    )


def _select_row_per_key(
    agg_function: str,
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    hash_columns = ", ".join(map(quoted, cluster_by or keys))
    columns, keys = list(map(quoted, columns)), list(map(quoted, keys))
    value_columns = ", ".join(name for name in columns if name not in keys)
    # This aggregate sorts by its keys. Row keys share long prefixes, so compare their hashes first.
    deduped = df.groupBy(F.expr(f"xxhash64({hash_columns})"), *keys).agg(
        F.expr(
            f"{agg_function}(struct({value_columns}), struct({', '.join(order)})) AS _row"
        )
    )
    return deduped.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in columns)
    )
