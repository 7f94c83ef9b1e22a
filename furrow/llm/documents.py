"""Shared helpers for document DataFrames: join keys, text batching and training data sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from furrow.session import collect_metadata, create_local_df

_BATCH_BYTES = 1 << 20
_SAMPLE_HASH_RANGE = 1 << 52
# The distinct count is approximate, so oversample slightly to reach the requested size.
_OVERSAMPLING = 1.2


def document_key(*extra_cols: str) -> Column:
    """Build a struct key from ``doc_id`` and a hash of the text and ``extra_cols``.

    The key distinguishes documents with null or duplicate ids, and makes joins null-safe.
    """
    return F.struct("doc_id", F.xxhash64("text", *extra_cols).alias("content"))


def join_documents(keys_df: DataFrame, docs: DataFrame, join_key: Column) -> DataFrame:
    """Join ``docs`` to the ``key`` column of ``keys_df``, adding each match as a ``document`` struct.

    Documents are deterministically deduplicated by key before the shuffle.
    """
    # Casting the key in the join, even just for nullability, would shuffle the texts a second time.
    join_key = join_key.cast(keys_df.schema["key"].dataType.toNullable())
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("document"))
    tiebreaker = F.xxhash64(F.to_json(F.col("document").dropFields("text")))
    return (
        keyed_docs.groupBy("key")
        .agg(F.min_by("document", tiebreaker).alias("document"))
        .join(keys_df, "key")
    )


def annotate_documents(
    docs: DataFrame, annotate_batch: Callable[[list[str]], Sequence], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``annotate_batch`` to batches of complete texts.

    The function receives about 1 MB per call, with nulls replaced by '', and returns one sequence per
    column. Only the texts are sent from the JVM to Python, each exactly once, and there is no shuffle.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @F.arrow_udf(output_schema)
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in slice_by_size(batch, pc.binary_length(batch), _BATCH_BYTES):
                columns = zip(annotate_batch(texts.to_pylist()), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    # The inline generator prevents Spark from re-evaluating the UDF in a downstream filter.
    return docs.drop(*output_schema.names).select(
        "*", F.inline(F.array(annotate_udf(text)))
    )


def slice_by_size(values: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Split ``values`` into consecutive slices whose total size exceeds ``limit`` by at most one value."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (values[start:end] for start, end in pairwise([*starts, len(values)]))


def sample_distinct_texts(
    docs: DataFrame, sample_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Sample slightly more than ``sample_size`` distinct texts per group of the non-null ``by`` columns.

    Returns the ``by`` columns, ``text`` and ``draw``, the text hash used for sampling. Taking the
    ``sample_size`` lowest hashes gives a uniform sample that is independent of ids and partitioning.
    """
    hashed_df = docs.where("text IS NOT NULL").select(
        *by, "text", F.pmod(F.xxhash64("text"), F.lit(_SAMPLE_HASH_RANGE)).alias("draw")
    )
    fraction = (
        _OVERSAMPLING
        * sample_size
        / F.greatest(F.approx_count_distinct("draw"), F.lit(1))
    )
    thresholds_df = hashed_df.groupBy(*by).agg(
        (fraction * _SAMPLE_HASH_RANGE).alias("ceiling")
    )
    threshold_rows = [
        tuple(row) for row in collect_metadata(thresholds_df, "groups to sample from")
    ]
    thresholds_df = create_local_df(
        docs.sparkSession, threshold_rows, thresholds_df.schema.toDDL()
    )
    if by:
        hashed_df = hashed_df.join(F.broadcast(thresholds_df), list(by))
    else:
        hashed_df = hashed_df.withColumn("ceiling", F.lit(threshold_rows[0][0]))
    return hashed_df.where("draw < ceiling").drop("ceiling").distinct()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
