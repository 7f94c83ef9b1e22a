"""Tests for the query plan properties that the jobs rely on at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from furrow.dataset import Dataset
from furrow.operators.dedup import get_latest_rows
from furrow.operators.joins import join_repeat_sheets, lookup_join
from furrow.operators.references import resolve_foreign_keys
from furrow.plans.extraction import Extraction
from furrow.session import (
    MAX_METADATA_ROWS,
    collect_metadata,
    session_settings,
    shared_folder,
)
from furrow.sources.csv_files import read_records
from tests.support.made import dependency_rule, make_rule_book
from tests.support.tables import assert_same_rows

SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture(scope="module")
def data(spark, sample):
    return Dataset(spark, sample.folder)


def test_dedup_uses_partial_aggregation_before_shuffle(data, plan):
    plan_text = plan(get_latest_rows(data.applications, "parent_key"))
    assert plan_text.index("partial_max_by") < plan_text.index("hashpartitioning")


def test_lookup_join_uses_skew_join_against_aggregate(spark, plan):
    df = spark.range(60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id))"
    )
    key_counts = df.groupBy("key").agg(F.count("*").alias("size"))
    with session_settings(spark, SKEW_JOIN_SETTINGS):
        baseline = df.join(key_counts, "key", "left")
        optimized = lookup_join(df, key_counts, ["key"])
        assert len(baseline.collect()) == len(optimized.collect()) == 60_000
    assert "skew=true" not in plan(baseline)
    assert "skew=true" in plan(optimized)


def test_join_repeat_sheets_uses_skew_join_for_hot_parent_key(spark, plan):
    df = spark.range(60_000, numPartitions=12).selectExpr(
        "'f' AS file_name",
        "string(id) AS row_key",
        "string(if(id % 3 = 0, 0, id)) AS parent_key",
    )
    with session_settings(spark, SKEW_JOIN_SETTINGS):
        joined = join_repeat_sheets({"top": df, "middle": df, "bottom": df})
        assert len(joined.collect()) == 60_000
    assert len(re.findall(r"\(\d+\) SortMergeJoin\(skew=true\)", plan(joined))) == 2


def test_collect_metadata_rejects_large_tables(spark):
    with pytest.raises(ValueError, match="at most"):
        collect_metadata(spark.range(MAX_METADATA_ROWS + 1), "rules")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_single_line_csv_records_are_not_shuffled(spark, plan, tmp_path):
    (tmp_path / "pets.csv").write_text('name,age\nRex,3\n"Tom, Jr",4\n')
    assert not re.search(
        r"\bExchange|Window", plan(read_records(spark, [str(tmp_path)]))
    )


def test_hot_key_in_parent_table_is_split_across_partitions(spark, many_partitions):
    parents = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 'nan', string(id)) AS name"
    )
    records = spark.sql("SELECT explode(array('nan', '1', '3', NULL)) AS owner")
    rules = make_rule_book(
        dependency_rule("pets", "owner", "owners", "name")
    ).dependencies()
    resolved = resolve_foreign_keys(
        records, rules, SimpleNamespace(read=lambda _: parents), parents_per_task=200
    )
    assert_same_rows(
        resolved.groupBy("owner").count(),
        [("nan", 10_000), ("1", 1), ("3", 1), (None, 1)],
    )
    assert (
        max(
            count
            for _, count in resolved.groupBy(F.spark_partition_id()).count().collect()
        )
        < 3000
    )


def test_broadcastable_parent_table_skips_hot_key_detection(spark):
    parents = spark.range(30).selectExpr(
        "id", "if(id % 3 = 0, 'nan', string(id)) AS name"
    )
    records = spark.sql("SELECT explode(array('nan', '1', '3', NULL)) AS owner")
    rules = make_rule_book(
        dependency_rule("pets", "owner", "owners", "name")
    ).dependencies()
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "planning")
    try:
        resolved = resolve_foreign_keys(
            records, rules, SimpleNamespace(read=lambda _: parents), parents_per_task=2
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(
        resolved.groupBy("owner").count(), [("nan", 10), ("1", 1), ("3", 1), (None, 1)]
    )
    assert not get_job_ids("planning")


def test_role_filter_is_pushed_down_to_materialized_extraction(spark, sample, plan):
    data = Dataset(spark, sample.folder)
    [role] = data.rules.roles("far_farms")
    extraction = Extraction(data.sheets, data.rules, ["far_farms", "soc_associations"])
    assert re.search(r"PushedFilters: .*EqualTo\(role,0\)", plan(extraction.rows(role)))
