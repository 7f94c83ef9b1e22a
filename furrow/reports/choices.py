"""Option frequencies for choice questions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.form import Question
from furrow.operators import answers as steps


def tabulate_options(
    sheets: Mapping[str, DataFrame],
    questions: Sequence[Question],
    options_df: DataFrame,
) -> DataFrame:
    """Count the current answers and distinct events per option, including options never selected.

    The denominator of ``event_share`` is the number of events that selected any option of the question.
    """
    questions = steps.filter_questions_by_family(questions, "options")
    answers_df = steps.unpivot_answers(
        steps.get_current_sheets(sheets, questions), questions
    )
    choices_df = steps.lookup_options(
        steps.split_choices(answers_df, questions), options_df
    )
    counts_df = (
        choices_df.filter("option_id IS NOT NULL")
        .groupingSets(
            [["question", "option_id"], ["question"]], "question", "option_id"
        )
        .agg(
            F.count("*").alias("n_answers"), F.count_distinct("event").alias("n_events")
        )
    )
    # The max comes from the question's subtotal row. Questions have few options, so partitions are small.
    question_event_count = F.max("n_events").over(Window.partitionBy("question"))
    question_options_df = options_df.filter(
        F.col("question").isin([question.id for question in questions])
    )
    return (
        question_options_df.selectExpr(
            "id AS option_id", "question", "name AS option_name"
        )
        .join(counts_df, ["option_id", "question"], "full")
        .fillna(0, ["n_answers", "n_events"])
        .withColumn("event_share", F.try_divide("n_events", question_event_count))
        .filter("option_id IS NOT NULL")
    )
