"""Data-quality checks on translated survey answers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.form import Question
from furrow.operators import answers as steps
from furrow.operators.joins import lookup_join
from furrow.operators.units import UnitConversions
from furrow.plans.survey import Survey
from furrow.rules import RuleBook
from furrow.session import checkpoint

_COUNTED_OUTCOMES = {
    "n_blank_choice": steps.BLANK_CHOICE,
    "n_unmatched": steps.UNMATCHED_CHOICE,
    "n_invalid": steps.INVALID,
    "n_bad_date": steps.BAD_DATE,
    "n_kept": steps.KEPT,
}


def reconcile_answers(survey: Survey) -> DataFrame:
    """Count answers by outcome, and the resulting responses, for each file and question."""
    outcome = F.col("outcome")
    is_first_match = F.col("first_match")
    return survey.answers.groupBy("file_name", "question").agg(
        F.count_if(is_first_match).alias("n_answers"),
        *(
            F.count_if(is_first_match & (outcome == o)).alias(name)
            for name, o in _COUNTED_OUTCOMES.items()
        ),
        F.count_if(outcome == steps.KEPT).alias("n_responses"),
    )


def unit_usage(
    sheets: Mapping[str, DataFrame], questions: Sequence[Question], rules: RuleBook
) -> DataFrame:
    """Count numeric answers per question and unit, with the conversion factor if one exists."""
    unit_questions = [
        q
        for q in questions
        if UnitConversions.from_rules(rules, q.name, q.block_columns).column
    ]
    answers = steps.convert_units(
        steps.unpivot_answers(sheets, unit_questions, rules), unit_questions, rules
    )
    usage = checkpoint(
        answers.filter("raw_number IS NOT NULL")
        .groupBy("question", "raw_units", "factor", "fixed_units")
        .agg(
            F.count("*").alias("n_answers"), F.count_distinct("event").alias("n_events")
        )
    )
    totals = usage.groupBy("question").agg(F.sum("n_answers").alias("total"))
    return usage.join(steps.broadcast_question_stats(totals), "question").selectExpr(
        "question",
        "raw_units",
        "factor",
        "if(factor IS NULL, NULL, fixed_units) AS fixed_units",
        "n_answers",
        "n_events",
        "n_answers / total AS answer_share",
    )


def suggest_closest_options(
    sheets: Mapping[str, DataFrame],
    questions: Sequence[Question],
    options: DataFrame,
    max_edits: int = 2,
) -> DataFrame:
    """Suggest an option for each unmatched single-choice answer by case-insensitive edit distance.

    Answers are aggregated first, so distances are computed only once per distinct misspelling.
    """
    single_choice_questions = [
        question for question in questions if question.answer_type == "unique"
    ]
    answers = steps.unpivot_answers(sheets, single_choice_questions).filter(
        "raw_value != ''"
    )
    value_counts = answers.groupBy("question", "raw_value").agg(
        F.count("*").alias("n_answers")
    )
    choices = options.groupBy("question").agg(
        F.collect_list(F.struct("id", "name")).alias("all")
    )
    unmatched = lookup_join(value_counts, choices, ["question"]).filter(
        "array_contains(all.name, raw_value) IS NOT TRUE"
    )

    def score_option(option: Column) -> Column:
        name = option["name"].alias("option_name")
        distance = F.levenshtein(
            F.lower("raw_value"), F.lower(name), threshold=max_edits
        )
        return F.struct(
            distance.alias("distance"), option["id"].alias("option_id"), name
        )

    # levenshtein returns -1 when the distance exceeds the threshold.
    nearest = F.array_min(
        F.filter(F.transform("all", score_option), lambda o: o["distance"] >= 0)
    )
    return unmatched.withColumn("nearest", nearest).select(
        "question",
        "raw_value",
        "n_answers",
        "nearest.option_id",
        "nearest.option_name",
        "nearest.distance",
    )


def frequent_values(
    sheets: Mapping[str, DataFrame],
    questions: Sequence[Question],
    min_support: float = 0.002,
) -> DataFrame:
    """Return each question's frequent values: all that reach ``min_support``, none below half of it.

    Only one small frequent-items sketch per task and question is shuffled. A sketch that tracks
    m values has an error of at most 3.5/m of the answers, here a quarter of ``min_support``, so
    filtering at three quarters of ``min_support`` satisfies both guarantees.
    """
    max_items_tracked = round(3.5 / (min_support / 4))
    top_k = round(2 / min_support)
    answers = steps.unpivot_answers(sheets, questions).filter("raw_value != ''")
    return (
        answers.groupBy("question")
        .agg(
            F.count("*").alias("n_answers"),
            F.expr(f"approx_top_k(raw_value, {top_k}, {max_items_tracked}) AS top"),
        )
        .select("*", F.inline("top").alias("raw_value", "n_estimate"))
        .filter(F.col("n_estimate") >= 0.75 * min_support * F.col("n_answers"))
        .select("question", "raw_value", "n_answers", "n_estimate")
    )
