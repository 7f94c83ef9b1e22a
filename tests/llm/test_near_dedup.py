"""Tests for MinHash near-deduplication, using all-pairs Jaccard similarity as the reference."""

from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from furrow.llm import queries
from furrow.llm.minhash import MinHash
from furrow.llm.near_dedup import drop_near_duplicates, near_duplicates
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    apply_random_edits,
    create_edge_case_df,
    generate_text,
    create_texts_df,
)
from tests.llm.graphs import connected_components
from tests.support.tables import assert_same_rows


def shingle_set(text, shingle_size):
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def brute_force_dedup(texts_by_id, shingle_size):
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts_by_id.items()
    }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if left and right and 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in connected_components(shingles, edges).items()
    ]


@given(st.text("abAÉé \t\n\x0b\x1c\xa0"), st.integers(1, 5))
def test_sets_have_one_hash_per_distinct_shingle(text, shingle_size):
    assert len(MinHash(shingle_size).shingles(text)) == len(
        shingle_set(text, shingle_size)
    )


def test_signatures_estimate_jaccard_similarity():
    minhash = MinHash(1)
    words = [f"w{n}" for n in range(3000)]
    left_sig, right_sig = (
        minhash.signature(minhash.shingles(" ".join(part)))
        for part in (words[:2400], words[600:])
    )
    assert (left_sig == right_sig).mean() == pytest.approx(0.6, abs=0.1)


def test_sample_corpus_matches_brute_force(spark, sample):
    expected = brute_force_dedup(
        {doc["doc_id"]: doc["text"] for doc in sample["documents"]}, 2
    )
    assert_same_rows(queries.near_copies(spark, sample.folder), expected)


def test_finds_near_threshold_duplicates_in_large_buckets(spark, many_partitions):
    base_text = generate_text(1, 100)
    texts = [apply_random_edits(base_text, seed, 2 + seed % 7) for seed in range(150)]
    texts += [
        apply_random_edits(apply_random_edits(base_text, "cousin", 8), seed, 1)
        for seed in range(40)
    ]
    for seed in range(25):
        texts.append(apply_random_edits(texts[-1], seed, 4))
    words = [f"w{n}" for n in range(11)]
    texts += [
        " ".join(words),
        " ".join(words[:9]),
        " ".join(words[3:]),
        texts[5].upper(),
        "One",
        " one ",
    ]
    expected = brute_force_dedup(dict(enumerate(texts)), 2)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 150
    result_df = near_duplicates(
        create_texts_df(spark, texts), MinHash(2), block_places=16
    )
    assert_same_rows(result_df.drop("key"), expected)


def test_edge_case_rows(spark):
    docs_df = create_edge_case_df(
        spark, [*EDGE_CASE_ROWS, (10, apply_random_edits(LONG_TEXT, 1, 500), "en", "a")]
    )
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for i, row in enumerate(EDGE_CASE_ROWS)
        if i not in (5, 9)
    ]
    assert_same_rows(drop_near_duplicates(docs_df), expected)


def test_empty_input(spark):
    assert drop_near_duplicates(create_edge_case_df(spark, [])).isEmpty()
