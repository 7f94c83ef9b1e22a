"""Probabilistic record linkage between farmers without a valid document and stored people.

Uses the Fellegi-Sunter model. A field's weight increases with its agreement rate among true
matches (m-probability) and decreases with its chance agreement rate (u-probability). Visits that
do have a document provide the true matches.

Farmer-person pairs are never materialized. A pair's score depends only on which fields agree, so
people are aggregated by each field combination that could produce a match, and each farmer is
looked up once per combination. This finds the same best match as an exhaustive comparison,
however common a name or phone number is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.cells import clean_document, clean_phone, number, normalize_text
from furrow.operators.dedup import get_latest_rows, dedup_keep_first, dedup_keep_last
from furrow.operators.joins import lookup_join
from furrow.session import checkpoint, collect_metadata

FIELDS = ("name", "last_name", "phone", "town", "birth_year")


@dataclass(frozen=True)
class MatchWeights:
    """Match prior for a random pair and per-field agreement/disagreement weights, in natural-log odds."""

    prior: float
    agrees: dict[str, float]
    differs: dict[str, float]

    def decisive_combinations(self) -> list[tuple[str, ...]]:
        """Return the field combinations whose agreement can raise the match probability above 0.5."""
        informative_fields = [field for field in FIELDS if self.agrees[field] > 0]
        return [
            fields
            for size in range(1, len(informative_fields) + 1)
            for fields in combinations(informative_fields, size)
            if self.prior + sum(self.agrees[field] for field in fields) > 0
        ]


def link_undocumented(
    visits: DataFrame, people: DataFrame, towns: DataFrame, min_probability: float = 0.9
) -> DataFrame:
    """Return one row per current visit without a valid farmer document, with its best-matching person.

    ``status`` is ``linked`` at or above ``min_probability``, ``review`` for a weaker or tied
    candidate, and ``no match`` if there is no candidate. ``n_candidates`` counts the people who
    match on the same fields; ``person_id`` is the lowest of their ids.
    """
    farmers = checkpoint(normalize_farmers(visits))
    people = checkpoint(normalize_people(people, towns))
    weights = estimate_match_weights(farmers, people)
    undocumented = farmers.filter("document IS NULL")
    best_matches = undocumented.select("row_key", "farmer_name").join(
        find_best_matches(undocumented, people, weights), "row_key", "left"
    )
    status = (
        F.when(F.col("probability") >= min_probability, "linked")
        .when(F.col("person_id").isNotNull(), "review")
        .otherwise("no match")
    )
    return best_matches.withColumn("status", status)


def normalize_farmers(visits: DataFrame) -> DataFrame:
    """Extract the farmer from each current visit and normalize the match fields."""
    fields = _normalize_match_fields(
        "farmer_name", "farmer_phone", "farmer_town", number("farmer_born")
    )
    document = clean_document("farmer_doc").alias("document")
    return get_latest_rows(visits, "farmer_name", document, *fields)


def normalize_people(people: DataFrame, towns: DataFrame) -> DataFrame:
    """Normalize the match fields of stored people and deduplicate by cleaned document."""
    towns = towns.selectExpr("id AS municipality", "name AS town")
    with_town = lookup_join(people, towns, ["municipality"])
    with_full_name = with_town.withColumn(
        "full_name", F.concat_ws(" ", "name", "last_name")
    )
    fields = _normalize_match_fields("full_name", "phone", "town", F.col("birth_year"))
    normalized = with_full_name.select(
        "id", clean_document("document").alias("document"), *fields
    )
    dedup_key = F.expr("coalesce(document, concat('id ', id))")
    return dedup_keep_first(
        normalized.withColumn("person", dedup_key), ["person"], ["id"]
    ).drop("person")


def estimate_match_weights(farmers: DataFrame, people: DataFrame) -> MatchWeights:
    """Estimate weights from agreement rates among pairs sharing a document (m) and all pairs (u)."""
    person_lookup = people.select("document", F.struct(*FIELDS).alias("stored"))
    documented = lookup_join(
        farmers.filter("document IS NOT NULL"), person_lookup, ["document"]
    )
    match_counts = documented.selectExpr(
        "count(*) AS documented",
        "count(stored) AS stored",
        *(
            f"count_if({f} IS NOT NULL AND stored IS NOT NULL) AS given_{f}"
            for f in FIELDS
        ),
        *(f"count_if({f} = stored.{f}) AS equal_{f}" for f in FIELDS),
    ).first()

    # For each value, the number of chance agreements is its farmer count times its people count.
    combined = farmers.selectExpr("1D AS is_farmer", *FIELDS).union(
        people.selectExpr("0D", *FIELDS)
    )
    value_counts = (
        combined.unpivot("is_farmer", list(FIELDS), "field", "value")
        .filter("value IS NOT NULL")
        .groupBy("field", "value")
        .agg(
            F.sum("is_farmer").alias("farmers"), F.expr("sum(1 - is_farmer) AS people")
        )
    )
    field_counts = value_counts.groupBy("field").agg(
        F.sum("farmers"), F.expr("sum(farmers * people)")
    )
    chance_counts = {
        field: counts for field, *counts in collect_metadata(field_counts, "fields")
    }

    n_people = max(people.count(), 1)
    agreement_weights, disagreement_weights = {}, {}
    for field in FIELDS:
        m_prob = _smoothed_rate(
            match_counts[f"equal_{field}"], match_counts[f"given_{field}"]
        )
        n_non_null, n_equal = chance_counts.get(field, (0, 0))
        u_prob = _smoothed_rate(n_equal, n_non_null * n_people)
        agreement_weights[field] = max(math.log(m_prob / u_prob), 0.0)
        disagreement_weights[field] = min(math.log((1 - m_prob) / (1 - u_prob)), 0.0)
    match_rate = _smoothed_rate(match_counts["stored"], match_counts["documented"])
    return MatchWeights(
        math.log(match_rate / (1 - match_rate) / n_people),
        agreement_weights,
        disagreement_weights,
    )


def find_best_matches(
    farmers: DataFrame, people: DataFrame, weights: MatchWeights
) -> DataFrame:
    """Return the highest-scoring person for each farmer who has a candidate with positive log odds."""
    field_combinations = weights.decisive_combinations() or [FIELDS]

    def explode_match_keys(df: DataFrame, *columns: str) -> DataFrame:
        struct_exprs = (
            f"('{'+'.join(fields)}' AS matched_on, concat({", '|', ".join(fields)}) AS agreed,"
            f" {sum(weights.agrees[f] - weights.differs[f] for f in fields)}D AS gain)"
            for fields in field_combinations
        )
        exploded = df.selectExpr(*columns, f"inline(array({', '.join(struct_exprs)}))")
        return exploded.filter("agreed IS NOT NULL")

    join_keys = ["matched_on", "agreed"]
    disagreement_sql = " + ".join(
        f"if({f} IS NULL, 0, {weights.differs[f]}D)" for f in FIELDS
    )
    farmer_keys = explode_match_keys(
        farmers, "row_key", f"{weights.prior}D + {disagreement_sql} AS floor"
    )
    farmer_keys = farmer_keys.selectExpr(
        "row_key", *join_keys, "floor + gain AS log_odds"
    ).filter("log_odds > 0")
    candidates = (
        explode_match_keys(people, "id")
        .groupBy(*join_keys)
        .agg(F.min("id").alias("person_id"), F.count("*").alias("n_candidates"))
    )
    matches = lookup_join(farmer_keys, candidates, join_keys, "inner")
    return dedup_keep_last(matches, ["row_key"], ["log_odds", "matched_on"]).selectExpr(
        "row_key",
        "person_id",
        "matched_on",
        "n_candidates",
        "log_odds",
        "1 / (n_candidates + exp(-log_odds)) AS probability",
    )


def _normalize_match_fields(
    full_name_col: str, phone_col: str, town_col: str, birth_year: Column
) -> list[Column]:
    name_parts = F.split(normalize_text(full_name_col), " ", 2)
    exprs = [
        F.get(name_parts, 0),
        F.get(name_parts, 1),
        clean_phone(phone_col),
        normalize_text(town_col),
        birth_year.try_cast("int").cast("string"),
    ]
    return [expr.alias(field) for field, expr in zip(FIELDS, exprs)]


def _smoothed_rate(successes: float, trials: float) -> float:
    """Return the Laplace-smoothed success rate, which is never 0 or 1."""
    return (successes + 1) / (trials + 2)
