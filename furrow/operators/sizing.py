"""Inexpensive row counts for sizing shuffles and detecting skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.cells import quoted

_N_BUCKETS = 4096


def hash_bucket(keys: Sequence[str]) -> Column:
    """Hash ``keys`` into one of a fixed number of buckets."""
    return F.pmod(F.xxhash64(*map(quoted, keys)), F.lit(_N_BUCKETS))


def count_rows_per_bucket(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Count the rows in each :func:`hash_bucket` without shuffling the keys.

    A bucket's count is an upper bound on the row count of any key in it.
    """
    bucket_sizes = dict(df.groupBy(hash_bucket(keys)).count().collect())
    return [bucket_sizes.get(bucket, 0) for bucket in range(_N_BUCKETS)]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's default number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_partitions(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return the default partition count, increased if partitions would exceed ``rows_per_task`` rows."""
    return max(get_shuffle_partitions(spark), 1 + n_rows // rows_per_task)


class KeyPartitioner:
    """Co-locate rows with the same ``keys``, separating out hash buckets too large for one task.

    The rows of ``df`` are counted to choose the number of partitions and detect skewed buckets.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], rows_per_task: int = 250_000
    ):
        bucket_sizes = count_rows_per_bucket(df, keys)
        skew_threshold = rows_per_task + min(bucket_sizes)
        self.keys = keys
        self.crowded = [
            bucket for bucket, size in enumerate(bucket_sizes) if size > skew_threshold
        ]
        self._n_tasks = compute_num_partitions(
            df.sparkSession, sum(bucket_sizes), rows_per_task
        )

    def together(self, df: DataFrame) -> DataFrame:
        """Return the rows in non-skewed buckets, repartitioned by key."""
        non_skewed = (
            df.filter(~hash_bucket(self.keys).isin(self.crowded))
            if self.crowded
            else df
        )
        return non_skewed.repartition(self._n_tasks, *map(quoted, self.keys))

    def rest(self, df: DataFrame) -> DataFrame:
        """Return the rows in skewed buckets, which :meth:`together` excludes."""
        return df.filter(hash_bucket(self.keys).isin(self.crowded))
