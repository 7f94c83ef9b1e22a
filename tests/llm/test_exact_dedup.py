"""Tests for exact deduplication based on content-defined chunking."""

from collections import defaultdict

import pytest

from furrow.llm import queries, sql
from furrow.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    split_chunks,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_edge_case_df,
    generate_text,
    create_texts_df,
)
from tests.support.tables import assert_matches_sql, assert_same_rows, collect_rows


def test_groups_match_sql(spark, sample):
    assert_matches_sql(
        queries.exact_copies(spark, sample.folder), sample, sql.IDENTICAL_TEXT_GROUPS
    )


def test_chunks_are_bounded_lossless_and_stable_after_insertion(spark):
    texts = [
        LONG_TEXT,
        "Something new. " + LONG_TEXT,
        "x" * 100_000,
        "🙂" * 999,
        "a.\r\n" * 5000,
        "",
    ]
    chunks_by_doc = defaultdict(list)
    for row in (
        split_chunks(create_texts_df(spark, texts)).orderBy("position").collect()
    ):
        chunks_by_doc[row.key.doc_id].append(row.chunk)
    assert ["".join(chunks_by_doc[doc_id]) for doc_id in range(len(texts))] == texts
    assert (
        max(len(chunk) for chunks in chunks_by_doc.values() for chunk in chunks)
        <= 64 * 256
    )
    assert (
        len(chunks_by_doc[0]) > 500
        and len(set(chunks_by_doc[1]) - set(chunks_by_doc[0])) <= 3
    )


@pytest.mark.parametrize("digest_bits", [64, 2])
def test_groups_only_identical_texts_despite_hash_collisions(
    spark, many_partitions, digest_bits
):
    texts = [
        "a.b.",
        "b.a.",
        "a.a.",
        "a.",
        "A.",
        "a. ",
        "é",
        "é",
        *(generate_text(n % 9, 40) for n in range(30)),
    ]
    groups = [
        [doc_id for doc_id, other in enumerate(texts) if other == text]
        for text in texts
    ]
    result_df = find_exact_duplicates(
        create_texts_df(spark, texts), mean_pieces=1, digest_bits=digest_bits
    )
    expected = [(doc_id, max(group), len(group)) for doc_id, group in enumerate(groups)]
    assert_same_rows(result_df.select("doc_id", "keep_id", "group_size"), expected)


def test_edge_case_rows(spark):
    actual = collect_rows(
        find_exact_duplicates(create_edge_case_df(spark)).select(
            "doc_id", "keep_id", "group_size", "kept"
        )
    )
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, 5, 7, 7, None, 8, 9)]
    duplicates = [(6, 6, 3, True), (6, 6, 3, False), (None, 6, 3, False)]
    assert_same_rows(
        actual, [(1, 2, 2, False), (2, 2, 2, True), *duplicates, *singletons]
    )

    expected_deduped = [
        (*row, *CONFLICTING_COLUMNS)
        for i, row in enumerate(EDGE_CASE_ROWS)
        if i not in (0, 5, 9)
    ]
    assert_same_rows(
        drop_exact_duplicates(create_edge_case_df(spark)), expected_deduped
    )


def test_empty_input(spark):
    assert drop_exact_duplicates(create_edge_case_df(spark, [])).isEmpty()
