"""Tests that sketches stay within their error bounds and iterative jobs match a reference implementation."""

import math
import re
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction

from furrow.audits import queries as audits
from furrow.functions import sql
from furrow.matching import queries as matching
from furrow.reports.queries import approx_farmer_coverage
from tests.support import brute_force as model
from tests.support.tables import assert_same_rows, collect_rows


def standard_values(tables, *sheets):
    query = f"""WITH {sql.answers(*sheets)}
        SELECT question, list_sort(list(standard_value)) FROM answers
        WHERE family = 'numeric' AND standard_value IS NOT NULL GROUP BY question"""
    return dict(tables.sql(query).fetchall())


def is_close_count(estimate, true_count):
    return abs(estimate - true_count) <= max(2, 0.05 * true_count)


def test_farmer_coverage(spark, tables):
    farmers = defaultdict(list)
    for visit in tables["visit_sheet"]:
        if visit["submitted_at"] and (
            document := model.clean_document(visit["farmer_doc"])
        ):
            for country in (
                None,
                (model.trim(visit["farmer_country"]) or "(unknown)").lower(),
            ):
                for month in (None, visit["submitted_at"].date().replace(day=1)):
                    farmers[country, month].append(document)
    rows = collect_rows(approx_farmer_coverage(spark, tables.folder))
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(v)) for key, v in farmers.items()]
    )
    assert all(is_close_count(row[3], len(set(farmers[row[:2]]))) for row in rows)


def test_answer_quantiles(spark, tables):
    values = standard_values(tables)
    rows = sorted(collect_rows(audits.approx_answer_quantiles(spark, tables.folder)))
    percentiles = (1, 5, 25, 50, 75, 95, 99)
    assert [r[:3] for r in rows] == [
        (q, p, len(values[q])) for q in sorted(values) for p in percentiles
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
    for question, percentile, n, estimate in rows:
        assert (
            bisect_left(values[question], estimate) <= (percentile + 0.5) / 100 * n + 1
        )
        assert (
            bisect_right(values[question], estimate) >= (percentile - 0.5) / 100 * n - 1
        )


def test_frequent_answers(spark, tables):
    query = f"WITH {sql.answers()} SELECT question, raw_value FROM answers WHERE raw_value != ''"
    answers = tables.sql(query).fetchall()
    counts = Counter(answers)
    totals = Counter(question for question, _ in answers)
    rows = collect_rows(audits.approx_frequent_answers(spark, tables.folder))
    assert {key for key, n in counts.items() if n >= 0.002 * totals[key[0]]} <= {
        r[:2] for r in rows
    }
    for question, value, n_answers, n_estimate in rows:
        assert n_answers == totals[question]
        assert counts[question, value] >= 0.001 * n_answers
        assert abs(n_estimate - counts[question, value]) <= 0.001 * n_answers


def test_document_screening(spark, tables):
    raw_documents = (
        visit[name]
        for visit in tables["visit_sheet"]
        for name in ("farmer_doc", "tech_doc")
    )
    incoming_counts = Counter(filter(None, map(model.clean_document, raw_documents)))
    new_documents = incoming_counts.keys() - {
        person["document"] for person in tables["soc_people"]
    }
    rows = collect_rows(matching.screen_new_documents(spark, tables.folder))
    assert_same_rows([row[:2] for row in rows], incoming_counts.items())
    reported_new = {document for document, _, maybe_stored in rows if not maybe_stored}
    assert reported_new <= new_documents
    assert len(new_documents - reported_new) <= 0.02 * len(new_documents) + 3


def test_clipped_ranges(spark, tables):
    expected = []
    values_by_question = standard_values(
        tables, sql.current("plot_sheet"), sql.current("fert_sheet")
    )
    for question, values in values_by_question.items():
        history = [[value for value in values if value > 0]]
        while inliers := history[-1]:
            logs = list(map(math.log, inliers))
            mean, threshold = statistics.fmean(logs), 3 * statistics.pstdev(logs) + 1e-9
            history.append(
                [
                    value
                    for value, log in zip(inliers, logs)
                    if abs(log - mean) <= threshold
                ]
            )
            if history[-1] == inliers:
                sizes = len(history[0]), len(inliers)
                expected.append(
                    (
                        question,
                        *sizes,
                        inliers[0],
                        inliers[-1],
                        math.exp(mean),
                        len(history) - 2,
                    )
                )
                break
    assert_same_rows(audits.clipped_answer_ranges(spark, tables.folder), expected)


def test_repaired_keys(spark, tables):
    def normalize_key(cell):
        text = model.trim(cell)
        if model.number(text) is None or not re.search("[.eE]", text):
            return text
        value = Fraction(text)
        return str(value) if value.denominator == 1 and abs(value) < 10**18 else text

    min_id_by_key = {}
    for person in sorted(tables["soc_people"], key=lambda person: person["id"]):
        if normalize_key(person["document"]):
            min_id_by_key.setdefault(normalize_key(person["document"]), person["id"])
    keys = [
        (v["file_name"], v["row_no"], normalize_key(v["farmer_doc"]))
        for v in tables["visit_sheet"]
    ]
    expected = [(*row, min_id_by_key.get(row[-1])) for row in keys]
    assert_same_rows(matching.repair_numeric_keys(spark, tables.folder), expected)
