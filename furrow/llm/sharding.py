"""Shuffle rows uniformly at random into shards of exact sizes, using a single exchange.

Follows Gustedt ("Randomized permutations in a coarse grained parallel environment", 2003).
Under a uniform permutation, the row counts sent from each partition to each destination follow a
multivariate hypergeometric distribution. We sample that count matrix, randomly assign each
partition's rows according to its counts, exchange the rows, and permute within each destination.

Destinations are *cells*: contiguous ranges of a shard that fit in one task. The matrix is never
materialized; each task derives its own row of it from the seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.session import checkpoint

# monotonically_increasing_id() stores the row index in these low bits and the partition id above them.
_INDEX_BITS = 33


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 0, cell_rows: int = 50_000
) -> DataFrame:
    """Shuffle ``df``, adding zero-based ``shard`` and ``slot`` (contiguous position in the shard) columns.

    Shard sizes differ by at most one row, and every permutation is equally likely. The result is
    sorted by shard and slot, in partitions of at most ``cell_rows`` rows. It is deterministic given
    ``seed`` and the partitions of ``df``, which are checkpointed so that a retried task produces
    the same assignment.

    Values are never inspected: null, long and duplicate rows each take one slot. Empty input
    produces empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    checkpointed = checkpoint(df.select(F.struct("*").alias("row")))
    partition_sizes = np.zeros(checkpointed.rdd.getNumPartitions(), np.int64)
    for partition_id, size in (
        checkpointed.groupBy(F.spark_partition_id()).count().collect()
    ):
        partition_sizes[partition_id] = size

    shard_sizes = _split_evenly(partition_sizes.sum(), n_shards)
    cells_per_shard = max(1, -(-int(shard_sizes[0]) // cell_rows))
    cell_sizes = np.array(
        [_split_evenly(size, cells_per_shard) for size in shard_sizes]
    )
    first_slots = (cell_sizes.cumsum(axis=1) - cell_sizes).ravel()

    @F.arrow_udf("cell int, first_slot long")
    def assign_destination(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        assignments = None
        for batch in batches:
            partition_ids, row_indexes = np.divmod(batch.to_numpy(), 1 << _INDEX_BITS)
            if assignments is None:
                assignments = assign_rows_to_cells(
                    partition_sizes, cell_sizes.ravel(), int(partition_ids[0]), seed
                )
            cell_ids = assignments[row_indexes]
            yield pa.StructArray.from_arrays(
                [cell_ids, first_slots[cell_ids]], ["cell", "first_slot"]
            )

    repartitioned = (
        checkpointed.withColumn("origin", F.monotonically_increasing_id())
        .select("*", F.inline(F.array(assign_destination("origin"))))
        .repartitionById(cell_sizes.size, F.col("cell"))
    )
    shuffle_window = Window.partitionBy("cell").orderBy(
        F.xxhash64(F.lit(seed), "origin"), "origin"
    )
    with_slots = repartitioned.withColumn(
        "slot", F.col("first_slot") + F.row_number().over(shuffle_window) - 1
    )
    shard = F.expr(f"int(cell DIV {cells_per_shard})")
    row = F.col("row").withField("shard", shard).withField("slot", F.col("slot"))
    return with_slots.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one Parquet folder per shard. Reading its files in name order yields rows in slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def assign_rows_to_cells(
    partition_sizes: np.ndarray, cell_sizes: np.ndarray, partition_id: int, seed: int
) -> np.ndarray:
    """Return the destination cell of each row in one partition.

    Repeatedly bisects the partition range, splitting each cell's capacity between the two halves.
    Each split is seeded by its range, so every task that needs it computes the same result.
    """
    low = 0
    high = len(partition_sizes)
    capacity = cell_sizes
    while high - low > 1:
        mid = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_counts = draw_hypergeometric(
            capacity, int(partition_sizes[low:mid].sum()), rng
        )
        low, high, capacity = (
            (low, mid, left_counts)
            if partition_id < mid
            else (mid, high, capacity - left_counts)
        )
    cell_ids = np.repeat(np.arange(len(capacity), dtype=np.int32), capacity)
    return np.random.default_rng([seed, low, high]).permutation(cell_ids)


def draw_hypergeometric(
    population_counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    NumPy's sampler is limited to a population of one billion. This one adds or removes items with
    equal probability until the sample size is reached. No step favours any item, so the sample is
    exactly uniform.
    """
    sample_counts = np.zeros_like(population_counts)
    while delta := sample_size - int(sample_counts.sum()):
        pool = population_counts - sample_counts if delta > 0 else sample_counts
        sample_counts += np.sign(delta) * rng.binomial(pool, abs(delta) / pool.sum())
    return sample_counts


def _split_evenly(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)
