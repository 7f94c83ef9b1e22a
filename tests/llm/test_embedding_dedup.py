"""Tests for embedding deduplication, using the full cosine similarity matrix as the reference."""

import numpy as np
import pytest

from furrow.llm import queries
from furrow.llm.embedding_dedup import Tile, find_embedding_duplicates
from furrow.session import create_local_df
from tests.llm.graphs import connected_components
from tests.support.tables import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(vectors, threshold=0.95):
    adjacency = (
        l2_normalize(vectors) @ l2_normalize(vectors).T >= threshold
    ) & ~np.eye(len(vectors), dtype=bool)
    component_ids = connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


@pytest.mark.parametrize("length, threshold", [(32, 0.95), (3, 0.999)])
def test_groups_dense_cluster_chain_and_duplicates_across_tiles(
    spark, many_partitions, length, threshold
):
    rng = np.random.default_rng(length)
    random_vectors = rng.normal(size=(300, length))
    noise_scale = (1 - threshold) ** 0.5
    cluster = random_vectors[0] + noise_scale * rng.normal(size=(250, length))
    chain = np.linspace(random_vectors[1], random_vectors[2], 60)
    vectors = rng.permutation(
        np.vstack([random_vectors, cluster, chain, cluster[:20], 4 * cluster[:40]])
    )
    embeddings_df = create_local_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    assert_same_rows(
        find_embedding_duplicates(embeddings_df, threshold, block_rows=70),
        brute_force_dedup(vectors, threshold),
    )


def test_sample_embeddings_match_brute_force(spark, sample):
    vectors = np.array(
        [
            row["embedding"]
            for row in sorted(sample["embeddings"], key=lambda row: row["vec_id"])
        ]
    )
    assert_same_rows(
        queries.similar_embeddings(spark, sample.folder), brute_force_dedup(vectors)
    )


def test_similarity_bounds_prune_dissimilar_pairs():
    vectors = np.random.default_rng(0).normal(size=(1000, 64))
    vectors[900] = vectors[7] + 0.1
    left, right = Tile(l2_normalize(vectors), np.eye(64)).candidates(
        np.arange(500), np.arange(500, 1000), 0.95
    )
    assert (left.tolist(), right.tolist()) == ([7], [900])


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
        (22, [2.0]),
        (23, [3.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (24, [1.0, 1.0, 0.0]),
        (24, [1.0, 1.0, -0.0]),
        (None, [-1.0]),
    ]
    embeddings_df = create_local_df(
        spark, [(*row, "x", "y") for row in rows], SCHEMA + ", node string, kept string"
    )
    duplicates = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), None]]
    assert_same_rows(
        find_embedding_duplicates(embeddings_df),
        [*singletons, *duplicates, *[(24, 1, 24, True)] * 2],
    )


def test_empty_input(spark):
    assert find_embedding_duplicates(create_local_df(spark, [], SCHEMA)).isEmpty()
