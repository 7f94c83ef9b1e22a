"""Tests that the generic operators return the same results regardless of partitioning."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.audits.ranges import exact_quantiles
from furrow.operators.components import connected_components
from furrow.operators.dedup import dedup_keep_first, dedup_keep_last
from furrow.operators.joins import join_repeat_sheets, lookup_join
from furrow.operators.membership import probe_bloom_filter, build_bloom_filter
from furrow.operators.ordering import (
    CHUNK_COLUMN,
    add_chunk_column,
    add_row_numbers,
    with_next,
    with_previous,
    with_running_total,
)
from furrow.session import create_local_df
from furrow.sources.tables import save_and_reload
from tests.support.made import sheet
from tests.support.tables import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_dedup_keeps_whole_rows_and_groups_null_keys(spark):
    df = create_local_df(
        spark,
        [
            ("a", 1, "x"),
            ("a", 2, None),
            (None, 3, "y"),
            (None, None, "z"),
            ("", 4, "w"),
        ],
        "`the.key` string, place int, value string",
    )
    last = dedup_keep_last(df, ["the.key"], ["place"])
    assert_same_rows(last, [("a", 2, None), (None, 3, "y"), ("", 4, "w")])
    first = dedup_keep_first(df, ["the.key"], ["place"])
    assert_same_rows(first, [("a", 1, "x"), (None, None, "z"), ("", 4, "w")])


def test_lookup_join_matches_null_keys_only_with_nulls_equal(spark):
    df = create_local_df(spark, [("a",), ("b",), (None,)], "key string")
    lookup_df = create_local_df(
        spark, [("a", 1), ("a", 2), (None, 3)], "key string, id int"
    )
    expected_non_null = [("a", 1), ("a", 2), ("b", None)]
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"]), [*expected_non_null, (None, None)]
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], nulls_equal=True),
        [*expected_non_null, (None, 3)],
    )


def test_join_keeps_child_rows_when_parent_sheet_is_empty(spark):
    sheets = {
        "up": sheet(spark, "row_key name"),
        "down": sheet(spark, "row_key parent_key name", ("f", "c", "p", "child")),
    }
    assert collect_rows(
        join_repeat_sheets(sheets).select("down.name", "up.row_no")
    ) == [("child", None)]


def test_row_numbers_follow_sort_order_across_partitions(spark):
    df = spark.range(1000, numPartitions=5).selectExpr("id * 7 % 1000 AS value")
    numbered = add_row_numbers(df, "id", ["value"], after=40, where="value % 3 != 0")
    eligible_values = [value for value in range(1000) if value % 3]
    expected = dict.fromkeys(range(1000)) | {
        value: 41 + i for i, value in enumerate(eligible_values)
    }
    assert_same_rows(numbered, expected.items())
    # Row numbers must remain stable after a downstream filter or union.
    unioned = df.selectExpr("-1 AS value", "0 AS id").union(
        numbered.filter("value >= 998")
    )
    assert_same_rows(unioned.distinct(), [(-1, 0), (998, expected[998]), (999, None)])


def test_unordered_row_numbers_have_no_gaps(spark):
    df = (
        spark.range(500, numPartitions=7)
        .filter("id NOT BETWEEN 100 AND 299")
        .toDF("value")
    )
    row_numbers = add_row_numbers(df, "id", where="value % 2 = 0").select("id").dropna()
    assert_same_rows(row_numbers, [(number,) for number in range(1, 151)])
    assert add_row_numbers(df.limit(0), "id", ["value"]).isEmpty()


def test_window_functions_span_chunks_of_large_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + [None, None, "b"]), i, rng.choice([1, 2, None]))
        for i in range(400)
    ]
    df = add_chunk_column(
        create_local_df(spark, rows, "team string, place int, value int"),
        ["team"],
        ["place"],
    )
    assert df.filter("team = 'hot'").select(CHUNK_COLUMN).distinct().count() >= 5
    for name, window_fn in {
        "before": with_previous,
        "after": with_next,
        "sum": with_running_total,
    }.items():
        df = window_fn(df, name, F.col("value"), ["team"], ["place"])

    rows_by_team, expected = defaultdict(list), []
    for row in rows:
        rows_by_team[row[0]].append(row)
    for team_rows in rows_by_team.values():
        values = [None, *(value for _, _, value in team_rows), None]
        for i, team_row in enumerate(team_rows):
            expected.append(
                (
                    *team_row,
                    values[i],
                    values[i + 2],
                    sum(filter(None, values[: i + 1])),
                )
            )
    assert_same_rows(df.drop(CHUNK_COLUMN), expected)


def test_exact_quantiles_interpolate(spark):
    rng = random.Random(2)
    values = {
        1: [rng.choice([0.0, rng.gauss(5, 9)]) for _ in range(802)],
        2: [4.0],
        3: [1.0, 2.0],
    }
    rows = [(question, value) for question in values for value in values[question]]
    df = create_local_df(spark, rows, "question bigint, standard_value double")
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.75, "top": 1.0}
    expected = [
        (q, *np.quantile(v, list(probabilities.values())).tolist())
        for q, v in values.items()
    ]
    assert_same_rows(exact_quantiles(df, probabilities), expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(150), 150)
    star = [(1999, leaf) for leaf in range(1000, 1050)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (501, 502),
        (502, 500),
        (500, 501),
        (700, 700),
    ]
    expected = (
        [(node, 0) for node in range(1, 150)]
        + [(node, 1000) for node in [*range(1001, 1050), 1999]]
        + [(501, 500), (502, 500)]
    )
    assert_same_rows(
        connected_components(create_local_df(spark, edges, "a int, b int")), expected
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    n_stored = 200_000
    keys = spark.range(2 * n_stored).selectExpr(
        "string(1000000 + id) AS key", "id % 2 = 0 AS stored"
    )
    bloom_filter = save_and_reload(
        build_bloom_filter(keys.filter("stored"), "key"), str(tmp_path)
    )
    size_bytes = sum(
        path.stat().st_size for path in tmp_path.rglob("*") if path.is_file()
    )
    assert size_bytes <= 4 * n_stored
    grouped_probes = probe_bloom_filter(keys, "key", bloom_filter, "passes").groupBy(
        "stored"
    )
    positive_rates = dict(grouped_probes.agg(F.expr("avg(int(passes))")).collect())
    assert positive_rates[True] == 1
    assert positive_rates[False] < 0.015
