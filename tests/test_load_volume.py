"""Tests that large loads avoid unnecessary sorting, shuffling and write volume."""

import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from furrow.operators.references import resolve_foreign_keys
from furrow.session import MAX_METADATA_ROWS, session_settings
from furrow.sources.staging import NEW, ParquetRun
from furrow.sources.tables import save_and_reload
from tests.support.made import dependency_rule, make_rule_book
from tests.support.plans import get_query_plan
from tests.support.tables import assert_same_rows


def test_join_to_large_parent_table_avoids_sort_and_broadcast(spark):
    parents = spark.range(MAX_METADATA_ROWS + 1).selectExpr(
        "id", "if(id < 2, 'twin', string(id)) AS name"
    )
    records = spark.sql("SELECT explode(array('twin', '7', 'nobody', NULL)) AS owner")
    rules = make_rule_book(
        dependency_rule("pets", "owner", "owners", "name")
    ).dependencies()
    resolved = resolve_foreign_keys(
        records, rules, SimpleNamespace(read=lambda _: parents)
    )
    assert not re.search("Sort|Broadcast", get_query_plan(resolved))
    assert_same_rows(
        resolved, [("twin", 0), ("twin", 1), ("7", 7), ("nobody", None), (None, None)]
    )


@pytest.mark.parametrize(
    "settings, codec",
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_tables_use_zstd_unless_session_sets_codec(spark, tmp_path, settings, codec):
    with session_settings(spark, settings):
        save_and_reload(spark.range(5, numPartitions=1), f"{tmp_path}/table")
        ParquetRun(spark, f"{tmp_path}/run").write(
            NEW, "pets", spark.range(5, numPartitions=1)
        )
    files = tmp_path.rglob("part-*.parquet")
    assert [
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    ] == [codec, codec]
