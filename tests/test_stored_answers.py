"""Tests for materializing a survey's validated answers."""

from pyspark.sql import functions as F
from furrow.session import SharedSettings, measured


def test_partitioned_materialization_avoids_sort(spark):
    materialized = measured(
        spark.range(100).withColumn("kind", F.col("id") % 3), partition_by=["kind"]
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in write_plan and "Sort" not in write_plan
    assert materialized.filter("kind = 0").count() == 34


def test_shared_settings_apply_until_last_overlapping_context_exits(spark):
    settings = SharedSettings({"furrow.test.setting": "on"})
    first = settings.held(spark)
    second = settings.held(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("furrow.test.setting") == "on"
    assert spark.conf.get("furrow.test.setting", None) is None
