"""Tests for language identification accuracy on held-out texts."""

from zlib import crc32

import numpy as np
import pytest

from furrow.llm import queries
from furrow.llm.language import (
    OneVsOneClassifier,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from furrow.session import create_local_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    SCHEMA,
    SYLLABLES,
    create_edge_case_df,
    generate_text,
    create_texts_df,
)
from tests.support.tables import assert_same_rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, generate_text(f"train{n}", 40, lang), lang, None)
        for lang in SYLLABLES
        for n in range(90)
    ]
    return train_language_model(create_local_df(spark, rows, SCHEMA), per_language=60)


def test_held_out_accuracy(spark, sample):
    rows = queries.document_languages(spark, sample.folder).collect()
    true_labels = {doc["doc_id"]: doc["lang"] for doc in sample["documents"]}
    assert sorted(row[:2] for row in rows) == sorted(
        (doc_id, crc32(str(doc_id).encode()) % 4 == 2) for doc_id in true_labels
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_distinguishes_languages_within_a_family(spark, model):
    assert {
        family: classifier.classes for family, classifier in model.within_family.items()
    } == {
        "germanic": ["de", "en", "nl"],
        "romance": ["es", "fr"],
    }
    rows = [
        (n, generate_text(n, 8, lang), lang, None)
        for lang in SYLLABLES
        for n in range(20)
    ]
    assert (
        identify_languages(create_local_df(spark, rows, SCHEMA), model)
        .filter("lang != lang_pred")
        .isEmpty()
    )


def test_prediction_uses_full_text(spark, model):
    text = generate_text(1, 3000, "de") + generate_text(1, 30_000, "es")
    assert (
        identify_languages(create_texts_df(spark, [text]), model).first().lang_pred
        == "es"
    )


def test_tie_resolves_to_first_class():
    assert OneVsOneClassifier(["a", "b"], np.zeros((4, 1))).winner(
        (np.array([1]), np.array([1.0]))
    ) == ("a", 0.5)


def test_edge_case_rows(spark, model):
    rows = identify_languages(
        create_edge_case_df(spark), train_language_model(create_edge_case_df(spark))
    ).collect()
    assert [(row.lang_pred, row.score, row.family) for row in rows[:4]] == [
        ("und", 0, None)
    ] * 4
    assert [row.lang_pred for row in rows[4:11]] == [
        "en",
        "en",
        "en",
        "fr",
        "de",
        "en",
        "es",
    ]
    assert all(row.lang_pred in SYLLABLES for row in rows[11:])
    assert_same_rows(
        filter_by_language_score(create_edge_case_df(spark), model, 0.99),
        [(*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS[4:11]],
    )


@pytest.mark.parametrize(
    "rows, expected",
    [([], ("und", 0)), (EDGE_CASE_ROWS[5:6], ("en", 1))],
    ids=["none", "one"],
)
def test_empty_or_single_language_training_data(spark, rows, expected):
    model = train_language_model(create_edge_case_df(spark, rows))
    assert (
        identify_languages(create_texts_df(spark, ["words"]), model).first()[2:4]
        == expected
    )
    assert identify_languages(create_edge_case_df(spark, []), model).isEmpty()
