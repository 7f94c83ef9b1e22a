"""Embedding deduplication by exact cosine similarity, using blocking and principal-axis pruning.

Unit vectors are rotated so that the dimensions with the most energy come first. The cosine similarity
of two vectors is at most their dot product over the leading dimensions plus the product of their suffix
norms (Cauchy-Schwarz), so most pairs are pruned after a quarter of the dimensions.

Distinct vectors are sorted along the first axis and split into equal-sized blocks. A *tile* is a pair
of blocks close enough on that axis to contain a match. Each tile emits a match count and one edge per
matched vector instead of all pairs, so dense clusters add computation but no extra rows. No match is
missed, but the number of tiles is quadratic in the number of blocks the first axis doesn't separate.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.forests import union_sets
from furrow.operators.components import connected_components
from furrow.operators.joins import lookup_join, union_all
from furrow.operators.ordering import add_row_numbers
from furrow.session import collect_metadata, create_local_df, measured, create_empty_df

_VALID_EMBEDDING_SQL = """exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""
_TILE_RESULT_SCHEMA = "node long, n_links long, root long"
_N_STAGES = 4
_STRIP_ROWS = 256
# Bounds are computed in single precision, so the tolerance is set well above float32 rounding error.
_TOLERANCE = 1e-3


def find_embedding_duplicates(
    vectors: DataFrame, threshold: float = 0.95, block_rows: int = 4096
) -> DataFrame:
    """Cluster rows whose ``embedding`` cosine similarity is at least ``threshold``, in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it matches directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that is its own id).

    Vectors that are null, empty, zero or contain a null or non-finite value never match, and neither
    do vectors of different dimensions. Identical vectors and duplicate rows are compared once, but count
    toward ``n_links``. ``component_id`` is null only if the component has no non-null id. Other columns
    are ignored, and empty input produces empty output.
    """
    embeddings_df = vectors.select("vec_id", "embedding")
    nodes_df = measured(
        embeddings_df.filter(_VALID_EMBEDDING_SQL)
        .groupBy("embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    dim_counts = collect_metadata(
        nodes_df.groupBy(F.size("embedding")).count(), "vector lengths"
    )
    match_dfs = [
        _compare_blocks(
            nodes_df.filter(F.size("embedding") == dim), count, threshold, block_rows
        )
        for dim, count in dim_counts
        if count > 1
    ]
    matches_df = measured(
        union_all(
            [create_empty_df(vectors.sparkSession, _TILE_RESULT_SCHEMA), *match_dfs]
        )
    )

    clustered_df = (
        nodes_df.join(
            matches_df.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(connected_components(matches_df.select("node", "root")), "node", "left")
        .selectExpr(
            "embedding",
            "first_id",
            "nvl(root, node) AS root",
            "nvl(n_links, 0) + copies - 1 AS n_links",
        )
    )
    component_ids_df = clustered_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    result_df = lookup_join(
        embeddings_df,
        lookup_join(clustered_df, component_ids_df, ["root"]),
        ["embedding"],
    )
    return result_df.selectExpr(
        "vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(component_id, vec_id) AS component_id",
    ).withColumn("kept", F.expr("vec_id <=> component_id"))


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the eigenvectors of the unit vectors' second-moment matrix as columns, largest eigenvalue first."""

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normalized_batches = (_unit_vectors(batch["embedding"]) for batch in batches)
        sums = np.ravel(sum(matrix.T @ matrix for matrix in normalized_batches)).astype(
            np.float64
        )
        yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

    partial_sums_df = vectors.select("embedding").mapInArrow(
        sum_second_moments, "cell long, value double"
    )
    sums = (
        partial_sums_df.groupBy("cell")
        .sum("value")
        .toArrow()
        .sort_by("cell")[1]
        .to_numpy()
    )
    dim = round(len(sums) ** 0.5)
    return np.linalg.eigh(sums.reshape(dim, dim)).eigenvectors[:, ::-1].copy()


class Tile:
    """The unit vectors of a tile, with their rotated coordinates and suffix norms for each pruning stage."""

    def __init__(self, unit_vectors: np.ndarray, axes: np.ndarray):
        self._units = unit_vectors
        rotated = (unit_vectors @ axes).astype(np.float32)
        boundaries = np.unique(np.linspace(0, len(axes), _N_STAGES + 1).astype(int))[
            :-1
        ]
        self._stages = [
            (rotated[:, start:end], np.linalg.norm(rotated[:, end:], axis=1))
            for start, end in pairwise(boundaries)
        ]

    def candidates(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows on each side with at least one pair whose similarity upper bound meets ``threshold``."""
        partial_products = 0
        for coordinates, suffix_norms in self._stages:
            products = coordinates[left] @ coordinates[right].T
            products += partial_products
            upper_bounds = np.outer(suffix_norms[left], suffix_norms[right])
            upper_bounds += products
            is_candidate = upper_bounds >= threshold - _TOLERANCE
            left_mask = is_candidate.any(axis=1)
            right_mask = is_candidate.any(axis=0)
            left = left[left_mask]
            right = right[right_mask]
            partial_products = products[np.ix_(left_mask, right_mask)]
        return left, right

    def links(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indexes of each match between a row in ``left`` and a later row in ``right``."""
        left, right = self.candidates(left, right, threshold)
        similarities = self._units[left] @ self._units[right].T
        i, j = np.nonzero((similarities >= threshold) & (left[:, None] < right))
        return left[i], right[j]


def _compare_blocks(
    nodes_df: DataFrame, n_vectors: int, threshold: float, block_rows: int
) -> DataFrame:
    """Compare candidate block pairs and return each matched vector's per-tile match count and ``root``."""
    axes = principal_axes(nodes_df)

    @F.arrow_udf("double")
    def project(embeddings: pa.Array) -> pa.Array:
        return pa.array(_unit_vectors(embeddings) @ axes[:, 0])

    def compare(table: pa.Table) -> pa.Table:
        return _compare_tile(table.sort_by("block"), axes, threshold)

    n_blocks = -(-n_vectors // block_rows)
    ranked_df = add_row_numbers(
        nodes_df.withColumn("lead", project("embedding")),
        "rank",
        ["lead", "node"],
        after=-1,
    )
    blocks_df = ranked_df.withColumn(
        "block", F.expr(f"rank * {n_blocks} DIV {n_vectors}")
    )
    return (
        blocks_df.join(
            F.broadcast(_candidate_block_ranges(blocks_df, threshold)), "block"
        )
        .select(
            "node",
            "copies",
            "embedding",
            "block",
            F.explode(F.sequence("first", "last")).alias("other"),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .groupBy("low", "high")
        .applyInArrow(compare, _TILE_RESULT_SCHEMA)
    )


def _candidate_block_ranges(blocks_df: DataFrame, threshold: float) -> DataFrame:
    """For each block, return the ``first`` and ``last`` block within matching distance on the first axis."""
    extents = collect_metadata(
        blocks_df.groupBy("block").agg(F.min("lead"), F.max("lead")), "blocks"
    )
    block_ids, block_mins, block_maxes = map(np.array, zip(*sorted(extents)))
    max_distance = np.sqrt(max(2 - 2 * threshold, 0)) + _TOLERANCE
    first = np.searchsorted(block_maxes + max_distance, block_mins, side="left")
    last = np.searchsorted(block_mins, block_maxes + max_distance, side="right") - 1
    block_ranges = list(zip(block_ids.tolist(), first.tolist(), last.tolist()))
    return create_local_df(
        blocks_df.sparkSession, block_ranges, "block long, first long, last long"
    )


def _compare_tile(table: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    nodes, copies, blocks = (
        table[name].to_numpy() for name in ("node", "copies", "block")
    )
    tile = Tile(_unit_vectors(table["embedding"].combine_chunks()), axes)
    low_rows, high_rows = (
        np.flatnonzero(blocks == table[side][0].as_py()) for side in ("low", "high")
    )
    n_links = np.zeros_like(nodes)
    roots = np.arange(len(nodes))
    for start in range(0, len(low_rows), _STRIP_ROWS):
        left, right = tile.links(
            low_rows[start : start + _STRIP_ROWS],
            high_rows[high_rows > start],
            threshold,
        )
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        union_sets(roots, left, right)
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )


def _unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.linalg.norm(values, axis=1, keepdims=True)
