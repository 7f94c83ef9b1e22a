"""Tests for shuffling rows into shards using hypergeometric sampling."""

import zlib
from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest

from furrow.llm import queries
from furrow.llm.sharding import (
    assign_rows_to_cells,
    draw_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import create_edge_case_df
from tests.support.tables import assert_same_rows, collect_rows


def expected_shard_positions(n_rows, n_shards):
    return sorted((i % n_shards, i // n_shards) for i in range(n_rows))


def test_draws_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    observed_counts = Counter(
        draw_hypergeometric(np.array([5, 7]), 4, rng)[0] for _ in range(10_000)
    )
    for k in range(5):
        assert observed_counts[k] / 10_000 == pytest.approx(
            comb(5, k) * comb(7, 4 - k) / comb(12, 4), abs=0.015
        )


def test_draws_from_a_hundred_billion_rows():
    sample_counts = draw_hypergeometric(
        np.full(1000, 10**8), 10**10, np.random.default_rng(0)
    )
    assert sample_counts.sum() == 10**10 and sample_counts.std() == pytest.approx(
        3000, rel=0.1
    )


def test_cell_assignments_are_consistent_across_tasks_and_uniformly_distributed():
    partition_sizes = np.array([2, 0, 1, 2])
    cell_sizes = np.array([3, 2])
    assignment_counts = Counter(
        tuple(
            np.concatenate(
                [
                    assign_rows_to_cells(
                        partition_sizes, cell_sizes, partition_id, seed
                    )
                    for partition_id in range(4)
                ]
            )
        )
        for seed in range(2000)
    )
    assert all(sum(assignment) == 2 for assignment in assignment_counts)
    assert len(assignment_counts) == comb(5, 2) and all(
        150 < count < 250 for count in assignment_counts.values()
    )


def test_manifest_assigns_each_document_exactly_once(spark, sample):
    rows = queries.shard_manifest(spark, sample.folder).collect()
    texts_by_id = {doc["doc_id"]: doc["text"].encode() for doc in sample["documents"]}
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (doc_id, len(text) + 16, zlib.crc32(text))
            for doc_id, text in texts_by_id.items()
        ],
    )
    assert sorted((row.shard, row.slot) for row in rows) == expected_shard_positions(
        len(texts_by_id), 40
    )
    assert {(row.law, row.grown_shard) for row in rows} == {("rows", None)}


def test_multi_cell_shards_are_shuffled_in_one_exchange_and_written_in_order(
    spark, tmp_path
):
    input_df = spark.range(3001, numPartitions=7)
    sharded_df = shuffle_into_shards(input_df, 3, cell_rows=200)
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    rows = collect_rows(sharded_df)
    assert [row[1:] for row in rows] == expected_shard_positions(3001, 3)
    ids = [row[0] for row in rows]
    assert sorted(ids) == list(range(3001))
    assert (
        abs(np.corrcoef(ids, range(3001))[0, 1]) < 0.08
        and abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.08
    )
    assert collect_rows(shuffle_into_shards(input_df, 3, cell_rows=200)) == rows
    assert collect_rows(shuffle_into_shards(input_df, 3, seed=1, cell_rows=200)) != rows

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [
        row_id for file in files for row_id in pq.read_table(file)["id"].to_pylist()
    ] == ids


def test_edge_case_rows_with_more_shards_than_rows(spark):
    docs_df = create_edge_case_df(spark)
    sharded_df = shuffle_into_shards(docs_df, 20)
    assert sorted(
        collect_rows(sharded_df.select("shard", "slot"))
    ) == expected_shard_positions(docs_df.count(), 20)
    assert_same_rows(
        sharded_df.drop("shard", "slot"), collect_rows(docs_df.drop("slot"))
    )


def test_empty_input(spark):
    assert shuffle_into_shards(create_edge_case_df(spark, []), 4).collect() == []
