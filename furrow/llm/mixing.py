"""Weighted source mixing using a low-discrepancy schedule of equal-sized blocks.

Each source's documents are randomly ordered (reshuffled every epoch), concatenated and split into
blocks with a fixed token count. The mix is a sequence of *slots* of one block each. Slot ``i`` is
assigned to the source whose cumulative weight interval contains the ``i``-th van der Corput point, and
a source's ``k``-th slot holds its ``k``-th block. As a result, both the full mix and every contiguous
range of it match the target proportions, to within a few blocks.

Planning shuffles only sizes and keys. Offsets and ranks use a two-level prefix sum, so each task
processes about the square root of a source's row count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import floor, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.documents import document_key, join_documents
from furrow.operators.ordering import CHUNK_COLUMN, with_running_total
from furrow.session import collect_metadata, create_local_df, measured

Weights = Mapping[str | None, float]

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """The assignment of document token ranges to the slots of a mix.

    ``sized`` has one row per document. Each row of ``passages`` places ``length`` tokens of a document,
    beginning at its token ``start``, at token ``offset`` within the block for ``slot``.
    """

    docs: DataFrame
    sized: DataFrame
    passages: DataFrame

    def taken(self) -> DataFrame:
        """Return each document's ``size`` and tokens ``taken``, with its source's ``source_size`` and ``target``."""
        usage_df = self.passages.groupBy("row").agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.sized.join(usage_df, "row", "left").selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "source",
            "first_slot",
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole documents with their original columns, one row per occurrence, in schedule order.

        A document truncated by its source's token target is included if at least half of it is sampled.
        """
        occurrences_df = self.passages.filter("start = 0 AND 2 * used >= size").select(
            "key", "slot", "offset"
        )
        scheduled_df = join_documents(occurrences_df, self.docs, document_key("source"))
        return scheduled_df.orderBy("slot", "offset").select("document.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    budget: float = 1.0,
    max_epochs: float = 3,
    block_tokens: int = 2048,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the total token count of ``docs``, allocated by ``source``.

    ``weights`` may be a function that receives the source names sorted by code point, null last. Sources
    without a weight are excluded. Each source is capped at ``max_epochs`` epochs, and any shortfall is
    redistributed to the others. Each source supplies its target, rounded down to a whole token, and only
    its last block can be partial. ``size`` is a row's token count and defaults to its word count. The
    plan depends on the rows and ``seed``, not on partitioning.

    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled. Long
    texts span blocks. Duplicate rows and rows with a null id each count as a separate document. Empty
    input produces empty output.
    """
    spark = docs.sparkSession
    size = F.regexp_count("text", F.lit(_WORD)) if size is None else size
    doc_sizes_df = measured(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            document_key("source").alias("key"),
            "source",
            F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        )
    )
    source_totals = collect_metadata(
        doc_sizes_df.groupBy("source").agg(F.sum("size"), F.count("*")), "sources"
    )
    source_totals.sort(key=lambda row: (row.source is None, row.source))
    names, sizes, doc_counts = ([row[i] for row in source_totals] for i in range(3))
    weights = weights(names) if callable(weights) else weights
    targets = compute_capped_targets(
        sizes, [weights.get(name, 0) for name in names], budget, max_epochs
    )
    quotas = [floor(target) for target in targets]

    sources_df = create_local_df(
        spark,
        list(
            zip(
                names,
                range(len(names)),
                sizes,
                map(float, targets),
                quotas,
                map(isqrt, doc_counts),
            )
        ),
        "name string, source_no long, source_size long, target double, quota long, n_chunks long",
    )
    doc_sizes_df = doc_sizes_df.join(F.broadcast(sources_df), F.expr("source <=> name"))
    slots_df = schedule_blocks(spark, [-(-quota // block_tokens) for quota in quotas])
    passages_df = _shuffled_blocks(doc_sizes_df, block_tokens, seed).join(
        slots_df, ["source_no", "block"]
    )
    return MixPlan(docs, doc_sizes_df, passages_df.drop("source_no", "block"))


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: float
) -> list[Fraction]:
    """Allocate ``budget`` times the total size by weight, capping each source at ``max_epochs`` times its size."""
    if min([*weights, budget, max_epochs]) < 0:
        raise ValueError("weights, budget and max_epochs can't be negative")
    active_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    remaining_tokens = Fraction(budget) * sum(sizes)
    remaining_weight = sum(active_weights.values())
    targets = [Fraction(0)] * len(sizes)
    # Process sources in the order they reach their cap, so a single pass is enough.
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        uncapped_target = remaining_tokens * active_weights[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_epochs) * sizes[source])
        remaining_tokens -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def schedule_blocks(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Assign each ``slot`` a ``source_no`` and a ``block`` of that source, given per-source ``block_counts``.

    Each boundary between two sources is the van der Corput point whose rank equals the cumulative block
    count. This rounds the cumulative weights so that each source gets exactly its number of blocks.
    """
    n_slots = sum(block_counts)
    n_bits = n_slots.bit_length()
    boundaries = np.array(
        [
            _nth_lowest_point(n, n_slots, n_bits)
            for n in accumulate(block_counts)
            if n < n_slots
        ]
    )

    @F.arrow_udf("long")
    def assign_source(slots: pa.Array) -> pa.Array:
        slot_ids = slots.to_numpy()
        points = sum(
            (slot_ids >> bit & 1) << (n_bits - 1 - bit) for bit in range(n_bits)
        )
        return pa.array(np.searchsorted(boundaries, points, side="right"))

    slots_df = spark.range(n_slots).select(
        F.col("id").alias("slot"),
        assign_source("id").alias("source_no"),
        F.expr(f"id DIV {isqrt(n_slots) + 1}").alias(CHUNK_COLUMN),
    )
    return with_running_total(
        slots_df, "block", F.lit(1), ["source_no"], ["slot"]
    ).drop(CHUNK_COLUMN)


def _nth_lowest_point(rank: int, n_points: int, n_bits: int) -> int:
    """Return the point with the given ``rank`` among the first ``n_points`` van der Corput points, as an integer.

    Relies on the even-indexed points falling in the lower half of the range.
    """
    point = 0
    for bit in reversed(range(n_bits)):
        n_lower = (n_points + 1) // 2
        if rank < n_lower:
            n_points = n_lower
        else:
            point = point | 1 << bit
            rank = rank - n_lower
            n_points = n_points - n_lower
    return point


def _shuffled_blocks(
    doc_sizes_df: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents and split them into passages at block boundaries, up to its token quota."""
    occurrences_df = (
        doc_sizes_df.filter("size > 0 AND quota > 0")
        .withColumn(
            "epoch", F.expr("explode(sequence(0, (quota - 1) DIV source_size))")
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "key"))
        .withColumn(CHUNK_COLUMN, F.pmod("draw", "n_chunks"))
    )
    return (
        with_running_total(
            occurrences_df,
            "before",
            F.col("size"),
            ["source_no", "epoch"],
            ["draw", "key", "row"],
        )
        .withColumn("first", F.expr("epoch * source_size + before"))
        .withColumn("used", F.expr("least(size, quota - first)"))
        .filter("used > 0")
        .withColumn("width", F.lit(block_tokens))
        .withColumn(
            "block",
            F.expr("explode(sequence(first DIV width, (first + used - 1) DIV width))"),
        )
        .withColumn("start", F.expr("greatest(block * width - first, 0)"))
        .withColumn(
            "length", F.expr("least((block + 1) * width - first, used) - start")
        )
        .withColumn("offset", F.expr("(first + start) % width"))
        .select(
            "source_no",
            "block",
            "offset",
            "source",
            "epoch",
            "key",
            "row",
            "start",
            "length",
            "used",
            "size",
        )
    )
