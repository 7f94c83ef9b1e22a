"""Survey answer jobs that run on a dataset folder and write any output to a scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.dataset import Dataset
from furrow.form import build_form_catalog
from furrow.functions.cells import parse_number
from furrow.functions.serials import (
    DEFAULT_EPOCH,
    SPREADSHEET_EPOCH,
    serial_to_timestamp,
)
from furrow.operators import answers as steps
from furrow.plans.survey import Survey, combine_responses
from furrow.plans.translate import translate_sheets
from furrow.schema import ANSWERS_TABLE, EXPORT_ORDER, RESPONSE_TABLES
from furrow.session import scratch_folder
from furrow.sources.staging import NEW
from furrow.sources.tables import save_and_reload


def question_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return every form's questions with their blocks."""
    dataset = Dataset(spark, folder)
    return build_form_catalog(
        dataset.table("frm_blocks"), dataset.table("frm_questions")
    )


def translate_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the five response tables and read them back as a single DataFrame."""
    dataset = Dataset(spark, folder)
    output = scratch_folder(spark, "staging")
    run = translate_sheets(
        dataset.sheets,
        dataset.rules,
        dataset.questions(),
        dataset.database(),
        output,
        entity_tables=[],
    )
    return combine_responses(
        {family: run.read(NEW, table) for family, table in RESPONSE_TABLES.items()}
    )


def responses_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Return every valid numeric answer with its value in standard units."""
    dataset = Dataset(spark, folder)
    responses_df = Survey(dataset.sheets, dataset.questions(), dataset.rules).responses(
        "numeric"
    )
    return responses_df.select(
        "event",
        "question",
        "raw_value",
        "fixed_value",
        "raw_units",
        "fixed_units",
        "validated",
    )


def combined_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid answers of all families as text, with units converted and choices mapped to IDs."""
    dataset = Dataset(spark, folder)
    survey = Survey(
        dataset.sheets, dataset.questions(), dataset.rules, dataset.table("frm_options")
    )
    return survey.staged(ANSWERS_TABLE)


def responses_date_spreadsheet_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Return each date answer's timestamp both as loaded and as displayed in the spreadsheet."""
    dataset = Dataset(spark, folder)
    date_questions = steps.filter_questions_by_family(dataset.questions(), "date")
    answers_df = steps.unpivot_answers(dataset.sheets, date_questions).filter(
        "raw_value != ''"
    )
    epoch_offset_days = (DEFAULT_EPOCH - SPREADSHEET_EPOCH).days
    return (
        answers_df.withColumn("days", parse_number(F.col("raw_value")))
        .withColumn("default_time", serial_to_timestamp(F.col("days")))
        .select(*EXPORT_ORDER, "question", "event", "raw_value", "default_time")
        .withColumn(
            "spreadsheet_time",
            F.timestamp_add("DAY", F.lit(-epoch_offset_days), "default_time"),
        )
    )


def answers_keep_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Write all answers to one long-format table, flagging invalid ones instead of dropping them."""
    dataset = Dataset(spark, folder)
    questions = dataset.questions()
    answers_df = steps.unpivot_answers(dataset.sheets, questions, dataset.rules)
    flagged_df = steps.flag_validated(
        steps.convert_units(answers_df, questions, dataset.rules), dataset.rules
    )
    columns = [
        *EXPORT_ORDER,
        "question",
        "event",
        "family",
        "raw_value",
        "validated",
        "error_text",
    ]
    return save_and_reload(flagged_df.select(columns), scratch_folder(spark, "answers"))


def answer_reject_log(spark: SparkSession, folder: str) -> DataFrame:
    """Log each answer that the translation drops, with the reason."""
    dataset = Dataset(spark, folder)
    survey = Survey(
        dataset.sheets, dataset.questions(), dataset.rules, dataset.table("frm_options")
    )
    return save_and_reload(survey.rejects(), scratch_folder(spark, "answer-rejects"))


def split_multiple_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Explode multi-select answers and look up each choice's ``option_id``, which is null if unmatched."""
    dataset = Dataset(spark, folder)
    multi_select_questions = [
        question
        for question in dataset.questions()
        if question.answer_type == "multiple"
    ]
    answers_df = steps.unpivot_answers(dataset.sheets, multi_select_questions)
    choices_df = steps.split_choices(
        answers_df.filter("raw_value != ''"), multi_select_questions
    )
    return (
        steps.lookup_options(choices_df, dataset.table("frm_options"))
        .filter("first_match")
        .selectExpr(
            *EXPORT_ORDER, "question", "raw_value AS choice", "event", "option_id"
        )
    )
