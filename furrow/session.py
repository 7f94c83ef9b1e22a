"""Spark session setup, with helpers for checkpointing, broadcasting and running concurrent jobs."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings affect performance and disk usage, not results.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # An import compiles a few hundred small stages, many of which can reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Rules expand to many column expressions; recording a call site for each is slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
MAX_METADATA_ROWS = 100_000
# Every open file buffers one row group in memory.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(16 << 20)}

_checkpoint_setup_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("furrow").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SharedSettings:
    """Thread-safe, reference-counted :func:`session_settings`. Restores settings when the last context exits."""

    def __init__(self, settings: Mapping[str, str]):
        self._settings = settings
        self._lock = threading.Lock()
        self._restore = ExitStack()
        self._blocks = 0

    @contextmanager
    def held(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            self._restore.enter_context(session_settings(spark, self._settings))
            self._blocks += 1
        try:
            yield
        finally:
            with self._lock:
                self._blocks -= 1
                if not self._blocks:
                    self._restore.close()


_concurrent_writer_settings = SharedSettings(
    {"spark.sql.maxConcurrentOutputFileWriters": "16"}
)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor reaches.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _checkpoint_setup_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and urlparse(configured_dir).path.rstrip("/") + "/" not in (
            current_dir or ""
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="furrow-"))
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for temporary output."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that uses Zstandard unless the session configures a codec.

    Snappy compresses keys and digits poorly. Parquet v2 delta-encodes ids and row numbers.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return (
        df.write.format("parquet")
        .option("compression", codec)
        .option("parquet.writer.version", "v2")
    )


def measured(
    df: DataFrame, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Materialize ``df`` like :func:`checkpoint`, but as Parquet so that Spark has size statistics.

    If the result is small, Spark broadcasts it without first shuffling the other side of a join.
    Filters on the ``partition_by`` columns benefit from partition pruning. ``compact`` writes with
    :func:`parquet_writer`, which saves disk space but makes Spark underestimate the table's size.
    """
    path = scratch_folder(df.sparkSession, "measured")
    writer = parquet_writer(df) if compact else df.write.format("parquet")
    if partition_by:
        # Without concurrent writers, each task would first sort all its rows and spill to disk.
        with _concurrent_writer_settings.held(df.sparkSession):
            writer.options(**_SMALL_ROW_GROUPS).partitionBy(*partition_by).save(path)
    else:
        writer.save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if its row count is small.

    Unlike :func:`measured`, this only writes files that Spark can clean up, so it is safe in every micro-batch.
    """
    df = checkpoint(df)
    return df.hint("broadcast") if df.count() <= MAX_METADATA_ROWS else df


def fits_broadcast(df: DataFrame, expansion_factor: int = 1) -> bool:
    """Return whether the estimated size of ``df`` times ``expansion_factor`` is within the broadcast threshold.

    This does not trigger a Spark job.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        * expansion_factor
        <= threshold
    )


def collect_metadata(df: DataFrame, description: str) -> list[Row]:
    """Collect metadata such as rules or form definitions, raising if it exceeds ``MAX_METADATA_ROWS``."""
    rows = df.limit(MAX_METADATA_ROWS + 1).collect()
    if len(rows) > MAX_METADATA_ROWS:
        raise ValueError(f"expected at most {MAX_METADATA_ROWS:,} {description}")
    return rows


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer detect that it is empty and eliminate joins."""
    return spark.createDataFrame([], schema).limit(0)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as one row per rule, that can be read without a Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), struct_type.names), struct_type
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on a few items, one thread each, so that small tables don't leave executors idle."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
