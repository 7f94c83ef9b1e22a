"""Tests for merging batches into the answer table, clustered by submission."""

from pyspark.sql import functions as F

from furrow.form import Question
from furrow.operators.dedup import dedup_in_clusters, dedup_keep_last
from furrow.operators.sizing import KeyPartitioner
from furrow.plans.answer_table import AnswerTable
from furrow.session import MAX_METADATA_ROWS
from furrow.sources.tables import KeyedTable, Table
from tests.support.tables import assert_same_rows, collect_rows

QUESTION = Question(1, "area", "int", "plot_sheet", "plot_area", False, ("plot_area",))


def merge_export(spark, path, file_name, n_rows, label):
    plots_df = spark.range(n_rows).selectExpr(
        "concat('visit-', id div 10, '/plot[', id % 10, ']') AS row_key",
        f"'{file_name}' AS file_name",
        "id + 2 AS row_no",
        "string(id) AS plot_area",
    )
    AnswerTable(spark, path).merge({"plot_sheet": plots_df}, [QUESTION], label)


def test_merge_colocates_rows_by_submission(spark, tmp_path, many_partitions):
    merge_export(spark, str(tmp_path), "a", 200, "first")
    files_df = (
        Table(spark, str(tmp_path))
        .read()
        .select(F.substring_index("row_key", "/", 1), F.input_file_name())
    )
    assert files_df.distinct().count() == 20


def test_replaying_large_batch_appends_no_rows(spark, tmp_path):
    path = str(tmp_path)
    batch_size = MAX_METADATA_ROWS + 1
    for file_name, n_rows, label in [
        ("a", batch_size, "early"),
        ("b", 5, "late"),
        ("a", batch_size, "again"),
    ]:
        merge_export(spark, path, file_name, n_rows, label)
    assert Table(spark, path).appended("again").count() == 0
    assert_same_rows(
        AnswerTable(spark, path).read().groupBy("file_name").count(),
        [("a", batch_size - 5), ("b", 5)],
    )


def test_merge_ignores_stale_rows_when_table_is_clustered_by_full_key(spark, tmp_path):
    existing_df = spark.sql(
        "SELECT 'plot_sheet' AS sheet, 'visit-0/plot[0]' AS row_key, 'b' AS file_name, 2L AS row_no,"
        " 'visit-0/plot[0]' AS event, map(1L, '9') AS answers"
    )
    KeyedTable(
        spark, str(tmp_path), existing_df.schema.toDDL(), ["sheet", "row_key"]
    ).merge(existing_df, "late")
    merge_export(spark, str(tmp_path), "a", 2, "early")
    answers_df = AnswerTable(spark, str(tmp_path)).read()
    assert_same_rows(
        answers_df.select("file_name", "raw_value"), [("b", "9"), ("a", "1")]
    )


def test_dedup_splits_skewed_cluster_across_partitions_by_key(spark, many_partitions):
    df = spark.range(6000).selectExpr(
        "if(id < 4000, 0, id div 10) AS root", "id div 2 AS key", "id"
    )
    deduped_df = dedup_in_clusters(
        df, ["root", "key"], ["id"], KeyPartitioner(df, ["root"], rows_per_task=500)
    )
    assert_same_rows(
        deduped_df, collect_rows(dedup_keep_last(df, ["root", "key"], ["id"]))
    )
    assert (
        max(
            size
            for _, size in deduped_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 500
    )
