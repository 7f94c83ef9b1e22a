"""Tests for PII detection and masking. All addresses, numbers and tokens are synthetic."""

import re
from dataclasses import replace
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furrow.llm import queries
from furrow.llm.pii.detection import (
    bootstrap_tagger,
    find_personal_data,
    mask_spans,
    train_tagger,
)
from furrow.llm.pii.network import BiLstmNetwork
from furrow.llm.pii.patterns import Span, find_pattern_spans
from furrow.llm.pii.tagger import SpanPrediction, merge_span_predictions
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_edge_case_df,
    generate_text,
    create_texts_df,
)
from tests.support.tables import assert_same_rows


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}
FRAGMENTS = [
    *"a_@.-+ (é٣0",
    "a@b.c",
    "@b.c",
    "1.2",
    ".0255",
    ".256",
    "4111",
    "4111111111111111",
    "+1 555",
    "1234",
]


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_tagger(
        create_edge_case_df(
            spark,
            [
                *EDGE_CASE_ROWS,
                *((n, generate_text(n, 60), None, None) for n in range(300)),
            ],
        )
    )


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    initial_network = BiLstmNetwork.initial(4, 3, rng, hidden=3, width=2)
    return BiLstmNetwork(
        *(
            param + rng.normal(0, 0.3, param.shape)
            for param in initial_network.parameters
        )
    )


def path_scores(network, emissions):
    return {
        path: emissions[range(len(path)), path].sum()
        + sum(network.transitions[tag_pair] for tag_pair in pairwise(path))
        for path in product(range(3), repeat=len(emissions))
    }


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


def test_patterns_avoid_catastrophic_backtracking():
    text = " x ".join(
        ["a" * 10**6, "1" * 10**6, "a@" * 10**5, "@a.b" * 10**5, "9" * 5000 + ".1.1.1"]
    )
    assert {span.kind for span in find_pattern_spans(text)} == {"email"}


def test_likelihood_and_gradients(network):
    rng = np.random.default_rng(2)
    symbols = rng.integers(4, size=(5, 2))
    tags = rng.integers(3, size=(5, 2))
    loss, gradients = network.gradients(symbols, tags)
    scores = [
        path_scores(network, network.emissions(symbols)[:, :, window])
        for window in range(2)
    ]
    assert loss == pytest.approx(
        sum(
            np.logaddexp.reduce([*s.values()]) - s[tuple(t)]
            for s, t in zip(scores, tags.T)
        )
    )
    for param, gradient in zip(network.parameters, gradients):
        for index in np.ndindex(param.shape):
            param[index] += 1e-6
            assert (network.gradients(symbols, tags)[0] - loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            param[index] -= 1e-6


def test_decoding_finds_highest_scoring_path(network):
    emissions = np.random.default_rng(3).normal(0, 2, size=(5, 3, 60))
    emissions[:, 0] += np.linspace(0, 12, 60)
    for window, path in enumerate(network.best_tags(emissions).T):
        scores = path_scores(network, emissions[:, :, window])
        assert tuple(path) == max(scores, key=scores.get)


def test_merges_cross_window_spans_using_highest_scoring_entity_type():
    predictions = [
        SpanPrediction(30, 34, "phone", 9),
        SpanPrediction(18, 30, "card", 50),
        SpanPrediction(35, 45, "ip", 1),
    ]
    assert merge_span_predictions(predictions) == [
        Span("card", 18, 34),
        Span("ip", 35, 45),
    ]


def test_tagger_detects_spans_regardless_of_window_boundaries(tagger):
    email = "maria.lopez@mail.example.org"
    words = generate_text("unseen", 120).split(" ")
    texts = [" ".join([*words[:i], email, *words[i:]]) for i in range(len(words))]
    expected_spans = [
        [Span("email", text.index(email), text.index(email) + len(email))]
        for text in texts
    ]
    for variant in (tagger, replace(tagger, window=100)):
        assert (
            np.mean(
                [
                    actual == expected
                    for actual, expected in zip(variant.tag(texts), expected_spans)
                ]
            )
            >= 0.95
        )


def test_tagger_detects_pii_missed_by_patterns_without_false_positives(spark, tagger):
    expected_masks = {
        "ana@example.org": "[EMAIL]",
        "+1 (202) 555-0143": "[PHONE]",
        "+1.202.55.143": "[PHONE]",
        "4111 1111 1111 1111": "[CARD]",
        "(202) 555-0143": "[PHONE]",
        "ana[at]example[dot]org": "[EMAIL]",
        "203[.]0[.]113[.]7": "[IP]",
        "3782 822463 10005": "[CARD]",
        "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b": "[SECRET]",
        **{
            value: value
            for value in (
                "2021-03-04",
                "$12.50",
                "1,250,000",
                "v1.20.3",
                "4111 1111 1111 1112",
            )
        },
    }
    template = "🙂 thely ouer {} sher whing."
    masked_df = mask_spans(
        find_personal_data(
            create_texts_df(spark, map(template.format, expected_masks)), tagger
        )
    )
    assert [row.text for row in masked_df.collect()] == list(
        map(template.format, expected_masks.values())
    )


def test_learns_new_entity_type_from_labelled_spans(spark):
    def make_labelled_example(seed):
        prefix = generate_text(seed, 12) + " "
        passport_no = f"QZ/{seed * 7919 % 10**5:05}"
        return f"{prefix}{passport_no} {generate_text(-seed, 12)}", [
            ("passport", len(prefix), len(prefix) + len(passport_no))
        ]

    train_rows = [
        *map(make_labelled_example, range(200)),
        (None, None),
        ("no labels", None),
    ]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    test_texts, expected_spans = zip(*map(make_labelled_example, range(200, 230)))
    assert train_tagger(spark.createDataFrame(train_rows, schema), n_augmented=0).tag(
        test_texts
    ) == list(expected_spans)


def test_detects_pii_in_sample_corpus(spark, sample):
    texts_by_id = {doc["doc_id"]: doc["text"] for doc in sample["documents"]}
    rows = queries.personal_data_spans(spark, sample.folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts_by_id)
    for row in rows:
        expected_spans = find_reference_spans(texts_by_id[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert row.spans == "" or re.search("[0-9@]", texts_by_id[row.doc_id])
    assert (
        np.mean(
            [
                "secret" in row.spans
                for row in rows
                if 'token = "' in texts_by_id[row.doc_id]
            ]
        )
        >= 0.9
    )


def test_edge_case_rows(spark, tagger):
    rows = [*EDGE_CASE_ROWS, (10, LONG_TEXT + " ana@example.org", None, None)]
    masked_df = mask_spans(
        find_personal_data(
            create_edge_case_df(spark, rows).withColumnRenamed("key", "spans"), tagger
        )
    )
    assert_same_rows(
        masked_df.select("doc_id", "text"),
        [*(row[:2] for row in EDGE_CASE_ROWS), (10, LONG_TEXT + " [EMAIL]")],
    )


def test_patterns_apply_without_training_data(spark):
    untrained_tagger = bootstrap_tagger(create_edge_case_df(spark, []))
    assert find_personal_data(
        create_texts_df(spark, ["a@b.c"]), untrained_tagger
    ).first().spans == [("email", 0, 5, False)]
    assert find_personal_data(
        create_edge_case_df(spark, []), untrained_tagger
    ).isEmpty()


def test_masking_handles_overlaps_nulls_and_many_spans(spark):
    n_lines = 100_000
    rows = [
        (
            1,
            "é a@b.c\n" * n_lines,
            [("email", 8 * n + 2, 8 * n + 7) for n in range(n_lines)],
        ),
        (2, "0123456789", [("card", 2, 4), ("phone", 1, 6), ("ip", 6, 8)]),
        (3, "not searched", None),
        (4, None, [("email", 0, 5)]),
    ]
    schema = "doc_id long, text string, spans array<struct<kind: string, start: int, end: int>>"
    masked_texts = dict(
        mask_spans(spark.createDataFrame(rows, schema)).drop("spans").collect()
    )
    assert masked_texts == {
        1: "é [EMAIL]\n" * n_lines,
        2: "0[PHONE][IP]89",
        3: "not searched",
        4: None,
    }
