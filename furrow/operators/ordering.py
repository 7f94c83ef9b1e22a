"""Skew-resistant row numbers, lag/lead values and running totals.

A standard window sends each group to one task. These operators split rows into *chunks*:
contiguous ranges of the sort order that each fit in a task. Windows run within a chunk, and one
summary row per chunk propagates the result across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.cells import quoted
from furrow.session import checkpoint

CHUNK_COLUMN = "_chunk"

# monotonically_increasing_id() stores the row index in these low bits and the partition id above them.
_INDEX_BITS = 33


def nulls_last(keys: Sequence[str]) -> list[Column]:
    """Return sort expressions for natural keys: ascending, with nulls last."""
    return [F.asc_nulls_last(quoted(key)) for key in keys]


def sorted_checkpoint(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Sort ``rows`` by ``order`` into partitions that are stable across reads.

    Spark samples its input to find the range bounds of a sort. Checkpointing first avoids
    computing ``rows`` twice, and allows skipping the shuffle when there is only one partition.
    """
    return _sort_within_partitions(checkpoint(rows), order)


def _sort_within_partitions(
    checkpointed: DataFrame, order: Sequence[str | Column]
) -> DataFrame:
    if checkpointed.rdd.getNumPartitions() > 1:
        return checkpoint(checkpointed.orderBy(*order))
    return checkpointed.sortWithinPartitions(*order)


def add_row_numbers(
    rows: DataFrame,
    name: str,
    order: Sequence[str] = (),
    after: int = 0,
    where: str | None = None,
) -> DataFrame:
    """Add column ``name`` with consecutive row numbers starting at ``after + 1``.

    Numbers follow ``order``; if it is empty, no rows are shuffled. Rows that do not match ``where``
    get null and are excluded from the sort. The input is checkpointed, so numbering is stable
    across reads and task retries.
    """
    rows = checkpoint(rows)
    if where is None:
        return add_row_numbers_to_checkpoint(rows, name, order, after)
    numbered = add_row_numbers_to_checkpoint(rows.filter(where), name, order, after)
    return numbered.unionByName(
        rows.filter(f"({where}) IS NOT TRUE"), allowMissingColumns=True
    )


def add_row_numbers_to_checkpoint(
    checkpointed: DataFrame, name: str, order: Sequence[str] = (), after: int = 0
) -> DataFrame:
    """Number rows like :func:`add_row_numbers`, given a checkpoint or a filtered view of one."""
    df = _sort_within_partitions(checkpointed, order) if order else checkpointed
    n_partitions = df.rdd.getNumPartitions()
    df = df.selectExpr(
        "*",
        "spark_partition_id() AS _partition",
        f"monotonically_increasing_id() % {1 << _INDEX_BITS} AS _index",
    )
    partition_sizes = {}
    if n_partitions > 1:
        partition_sizes = dict(df.groupBy("_partition").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(n_partitions - 1)), initial=after + 1
    )
    offset_sql = f"CAST(split('{','.join(map(str, offsets))}', ',') AS array<bigint>)[_partition]"
    return df.selectExpr(
        "* EXCEPT (_partition, _index)", f"{offset_sql} + _index AS {quoted(name)}"
    )


def add_chunk_column(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add :data:`CHUNK_COLUMN` by range partitioning, for rows with no natural chunk key.

    The result is checkpointed because range bounds are sampled and could differ between reads.
    """
    partitioned = rows.repartitionByRange(F.xxhash64(*group), *group, *order)
    return checkpoint(partitioned.withColumn(CHUNK_COLUMN, F.spark_partition_id()))


def with_previous(
    rows: DataFrame,
    name: str,
    value: Column,
    group: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add ``value`` from the group's previous row (null for the first). ``rows`` must be chunked."""
    return _with_adjacent_value(rows, name, value, group, order, step=-1)


def with_next(
    rows: DataFrame,
    name: str,
    value: Column,
    group: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add ``value`` from the group's next row (null for the last). ``rows`` must be chunked."""
    return _with_adjacent_value(rows, name, value, group, order, step=1)


def with_running_total(
    rows: DataFrame,
    name: str,
    value: Column,
    group: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows. ``rows`` must be chunked."""
    preceding = (Window.unboundedPreceding, -1)
    rows = _with_partition_key(rows, group)
    chunk_offsets = (
        rows.groupBy("_part")
        .agg(F.sum(value).alias("_sum"))
        .select(
            "_part",
            F.sum("_sum")
            .over(_cross_chunk_window(group).rowsBetween(*preceding))
            .alias("_carried"),
        )
    )
    within_chunk_sum = F.sum(value).over(
        _within_chunk_window(order).rowsBetween(*preceding)
    )
    total = F.coalesce(within_chunk_sum, F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return (
        rows.join(chunk_offsets, "_part")
        .withColumn(name, total)
        .drop("_part", "_carried")
    )


def _with_adjacent_value(rows, name, value, group, order, step: int) -> DataFrame:
    rows = _with_partition_key(rows, group)
    boundary_agg = F.min_by if step > 0 else F.max_by
    boundary_values = (
        rows.groupBy("_part")
        .agg(boundary_agg(value, F.struct(*order)).alias("_edge"))
        .select(
            "_part",
            F.lead("_edge", step).over(_cross_chunk_window(group)).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    has_adjacent_row = F.lead(F.lit(True), step, False).over(
        _within_chunk_window(order)
    )
    adjacent_value = F.when(
        has_adjacent_row, F.lead(value, step).over(_within_chunk_window(order))
    )
    return (
        rows.join(boundary_values, "_part", "left")
        .withColumn(name, adjacent_value.otherwise(F.col("_carried")))
        .drop("_part", "_carried")
    )


def _with_partition_key(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add the (group, chunk) key ``_part``, as a struct so that joins on it are null-safe."""
    return rows.withColumn("_part", F.struct(*group, CHUNK_COLUMN))


def _within_chunk_window(order: Sequence[str]):
    return Window.partitionBy("_part").orderBy(*order)


def _cross_chunk_window(group: Sequence[str]):
    return Window.partitionBy(*(f"_part.{name}" for name in group)).orderBy(
        f"_part.{CHUNK_COLUMN}"
    )
