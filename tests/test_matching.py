"""Tests for record linkage, nearby farm search and interview anomaly scoring. All names are synthetic."""

import math
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from furrow.dataset import Dataset
from furrow.matching import linkage
from furrow.matching.households import cluster_by_phone
from furrow.matching.nearby import find_nearby_pairs
from furrow.matching.queries import link_people_without_documents
from furrow.models.queries import suspect_interview_scores
from furrow.models.suspects import ANOMALY_RULES, score_interviews
from furrow.schema import EXPORT_LAYOUT
from furrow.session import create_local_df, create_empty_df
from tests.support import brute_force as model
from tests.support.tables import assert_same_rows, collect_rows


def test_every_undocumented_visit_has_one_link_result(spark, tables):
    visits = model.current(tables["visit_sheet"])
    expected = [
        (v["row_key"],) for v in visits if not model.clean_document(v["farmer_doc"])
    ]
    links = link_people_without_documents(spark, tables.folder).collect()
    assert_same_rows([(link.row_key,) for link in links], expected)
    assert all(
        (link.status == "no match") == (link.person_id is None) for link in links
    )


def test_linkage_precision_and_recall_with_masked_documents(spark, sample):
    data = Dataset(spark, sample.folder)
    masked_visits = data.visits.withColumn(
        "farmer_doc", F.expr("if(md5(row_key) < '4', '', farmer_doc)")
    )
    municipalities = data.stored("con_municipalities")
    links = linkage.link_undocumented(
        masked_visits, data.table("soc_people"), municipalities
    ).collect()

    visits = model.current(sample["visit_sheet"])
    visit_docs = {
        visit["row_key"]: model.clean_document(visit["farmer_doc"]) for visit in visits
    }
    person_docs = {
        person["id"]: model.clean_document(person["document"])
        for person in sample["soc_people"]
    }
    links = [link for link in links if visit_docs[link.row_key]]
    matchable = [
        link for link in links if visit_docs[link.row_key] in person_docs.values()
    ]
    linked = [link for link in links if link.status == "linked"]
    true_positives = [
        link
        for link in linked
        if person_docs[link.person_id] == visit_docs[link.row_key]
    ]
    assert len(matchable) > 100
    assert len(true_positives) >= 0.95 * len(linked)
    assert len(true_positives) >= 0.95 * len(matchable)


def test_best_matches_agree_with_brute_force(spark, awkward):
    data = Dataset(spark, awkward.folder)
    farmers = linkage.normalize_farmers(data.visits)
    people = linkage.normalize_people(
        data.table("soc_people"), data.stored("con_municipalities")
    )
    weights = linkage.MatchWeights(
        prior=-2.0,
        agrees=dict(zip(linkage.FIELDS, [2.01, 3.02, 4.04, 1.08, 1.16])),
        differs=dict.fromkeys(linkage.FIELDS, -0.5),
    )

    def compute_log_odds(farmer, person):
        non_null_fields = (
            field for field in linkage.FIELDS if farmer[field] is not None
        )
        field_matches = {
            field: farmer[field] == person[field] for field in non_null_fields
        }
        terms = (
            (weights.agrees if is_match else weights.differs)[f]
            for f, is_match in field_matches.items()
        )
        return weights.prior + sum(terms)

    expected, candidates = [], people.collect()
    for farmer in farmers.collect():
        best_score = max(compute_log_odds(farmer, person) for person in candidates)
        tied_ids = [
            person.id
            for person in candidates
            if math.isclose(compute_log_odds(farmer, person), best_score)
        ]
        expected += (
            [(farmer.row_key, min(tied_ids), len(tied_ids), best_score)]
            if best_score > 0
            else []
        )
    assert expected
    matches = linkage.find_best_matches(farmers, people, weights)
    assert_same_rows(
        matches.select("row_key", "person_id", "n_candidates", "log_odds"), expected
    )


def test_empty_people_table_yields_no_matches(spark, awkward):
    data = Dataset(spark, awkward.folder)
    empty_people = data.table("soc_people").limit(0)
    municipalities = data.stored("con_municipalities")
    links = linkage.link_undocumented(data.visits, empty_people, municipalities)
    assert collect_rows(links.select("status").distinct()) == [("no match",)]


def test_phone_clustering_is_transitive_and_ignores_placeholders(spark):
    chain = [
        (f"10000{i + offset}", f"300 000 000{i}") for i in range(5) for offset in (0, 1)
    ]
    shared_by_5, shared_by_6 = (
        [(f"{n}0000{i}", str(n) * 10) for i in range(n)] for n in (5, 6)
    )
    zeros = [("700000", "0" * 10), ("700001", "0" * 10)]
    contacts = create_local_df(
        spark,
        chain + shared_by_5 + shared_by_6 + zeros,
        "document string, phone string",
    )
    clusters = (
        cluster_by_phone(contacts)
        .filter("cluster_size > 1")
        .drop("document")
        .distinct()
    )
    assert_same_rows(clusters, [("100000", 6), ("500000", 5)])


def test_long_phone_chain_forms_one_cluster(spark):
    contacts = spark.range(200_000).selectExpr(
        "string(1000000 + (id + 1) div 2 * 7919 % 100003) AS document",
        "string(3000000000 + id div 2) AS phone",
    )
    assert collect_rows(cluster_by_phone(contacts).drop("document").distinct()) == [
        ("1000000", 100_001)
    ]


def test_dense_area_is_split_without_missing_or_duplicate_pairs(spark, many_partitions):
    farms = spark.range(60).selectExpr(
        "id",
        "'code' AS ext_id",
        "id AS farmer",
        "id * 1e-4 AS latitude",
        "1D AS longitude",
    )
    pairs = find_nearby_pairs(farms, farms_per_slice=3).select("id_a", "id_b")
    # Farms are 11.1 metres apart, so the next four are within each farm's search radius.
    assert_same_rows(
        pairs, [(a, b) for a, b in combinations(range(60), 2) if b - a <= 4]
    )


def test_every_current_visit_has_finite_score(spark, tables):
    scores = collect_rows(
        suspect_interview_scores(spark, tables.folder).select("row_key", "score")
    )
    expected = [(visit["row_key"],) for visit in model.current(tables["visit_sheet"])]
    assert_same_rows([row[:1] for row in scores], expected)
    assert all(0 <= score < math.inf for _, score in scores)


def test_injected_anomalies_are_flagged_and_weighted_by_rarity(spark):
    def get_visit_time(day):
        return datetime(2023, 6, 1, 9) + timedelta(days=day)

    visits, plots, applications = [], [], []
    for n in range(32):
        gps = f"{4 + n / 100} -70"
        visit = {
            "tech_doc": "123456",
            "submitted_at": get_visit_time(n),
            "farm_gps": gps,
        }
        visits.append(visit | {"row_key": f"v{n}", "farm_code": f"F{n}"})
        plot = dict.fromkeys(
            ["general_area", "sowing_quantity", "harvest_amount", "soil_ph"], f"{n}.3"
        )
        plot |= {
            "sowing_date": "44900",
            "harvest_date": "45000",
            "general_location": gps,
        }
        plot |= {"harvest_pests": "rust", "harvest_loss": "0"}
        plots.append(plot | {"row_key": f"p{n}", "parent_key": f"v{n}"})
    visits[2]["submitted_at"] = get_visit_time(1) + timedelta(minutes=3)
    visits[4]["submitted_at"] += timedelta(hours=14)
    visits[6] |= {
        "submitted_at": get_visit_time(5) + timedelta(minutes=20),
        "farm_gps": "9 -70",
    }
    plots[6]["general_location"] = None
    visits[8]["farm_gps"] = visits[7]["farm_gps"]
    plots[10]["general_location"] = "4.1 -71"
    plots[12] |= dict.fromkeys(["sowing_date", "soil_ph"])
    plots[14] = plots[15] | {"row_key": "p14", "parent_key": "v14"}
    plots[16] |= {
        "general_area": "10",
        "sowing_quantity": "50",
        "harvest_amount": "100",
    }
    plots.append(plots[16] | {"row_key": "second"})
    plots[18]["harvest_date"] = "44000"
    applications += [
        {"row_key": key, "parent_key": "p20", "fertilizer_amount": "7"}
        for key in "abcd"
    ]

    def create_sheet_df(layout, rows):
        columns = create_empty_df(spark, layout.schema).columns
        numbered_rows = (
            row | {"file_name": "f", "row_no": n} for n, row in enumerate(rows)
        )
        return create_local_df(
            spark,
            [tuple(map(row.get, columns)) for row in numbered_rows],
            layout.schema,
        )

    scored = score_interviews(
        *map(create_sheet_df, EXPORT_LAYOUT, (visits, plots, applications))
    ).collect()
    expected = {
        f"v{2 * n}": rule_name for n, rule_name in enumerate(ANOMALY_RULES, start=1)
    }
    assert {row.row_key: row.signs for row in scored if row.score} == expected | {
        "v15": expected["v14"]
    }
    scores = {row.row_key: row.score for row in scored}
    assert (scores["v2"], scores["v14"]) == pytest.approx((5, 4))
