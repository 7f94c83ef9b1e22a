"""Tests that recomputation after executor loss produces the same rows."""

import pytest

from furrow.llm import queries
from tests.support.tables import assert_same_rows


def lose_shuffle_files(spark):
    """Simulate executor loss by unregistering all map outputs of the single local executor."""
    spark.sparkContext._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        "driver"
    )


@pytest.mark.parametrize(
    "report",
    [
        queries.shard_manifest,
        queries.exact_copies,
        queries.similar_embeddings,
        queries.near_copies,
        queries.source_mix,
        queries.texts_without_repeated_runs,
    ],
)
def test_results_are_unchanged_after_shuffle_file_loss(
    spark, data_root, many_partitions, report
):
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_persistent_rdds())
    result_df = report(spark, f"{data_root}/sf0.001").selectExpr("to_json(struct(*))")
    baseline_rows = [tuple(row) for row in result_df.collect()]
    assert baseline_rows and set(get_persistent_rdds()) <= initial_rdd_ids

    lose_shuffle_files(spark)
    assert_same_rows([tuple(row) for row in result_df.collect()], baseline_rows)
