"""Translate answers from any version of a form using the database's question catalog.

No fixed layout is assumed. Each question is looked up in its block's sheet in every workbook, and a
report records the status of each workbook and question.
"""

from __future__ import annotations

import logging
from collections import defaultdict

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from furrow.form import Question, get_block_tab_name, read_all_questions, is_usable
from furrow.operators.joins import lookup_join
from furrow.plans.translate import QUARANTINE_LOG, Settings, write_answers
from furrow.rules import SURVEY, RuleBook
from furrow.schema import KEY_HEADINGS
from furrow.session import collect_metadata, create_local_df, measured
from furrow.sources.database import Database
from furrow.sources.staging import StagingArea, StagingRun
from furrow.sources.uploads import Uploads
from furrow.sources.workbooks import (
    MISSING_COLUMN,
    MISSING_SHEET,
    Unpacked,
    sheet_table,
)

logger = logging.getLogger(__name__)

QUESTIONS_LOG = "questions"
READ, BAD_QUESTION = "read", "bad question"


def translate_by_catalog(
    inputs: str,
    rules: RuleBook,
    database: Database,
    output: str,
    settings: Settings = Settings(),
) -> StagingRun:
    """Stage the answers of all blocks, including retired ones, from the workbooks under ``inputs``.

    Only files that can't be opened are quarantined. ``logs/questions`` has one row per readable file
    and question, with its ``status`` and its answer, response and event counts.
    """
    if settings.merge:
        raise ValueError(
            "answers that are translated by the catalogue can't be merged into earlier staging"
        )
    spark = database.spark
    search = _ColumnSearch(rules, settings.main_tab)
    for entry in sorted(
        collect_metadata(read_all_questions(database), "questions"),
        key=lambda row: row.question,
    ):
        search.add(entry)
    workbooks = Unpacked(
        Uploads(spark, inputs).read(),
        {tab: list(c.values()) for tab, c in search.columns.items()},
    )
    statuses_df = measured(search.statuses(workbooks))
    unreadable_questions_df = statuses_df.filter(F.col("status") != READ)
    for question_id, status, n_files in sorted(
        collect_metadata(
            unreadable_questions_df.groupBy("question", "status").count(), "questions"
        )
    ):
        logger.warning(
            "question %s could not be read in %s workbooks: %s",
            question_id,
            n_files,
            status,
        )

    rows_df = workbooks.rows(without=workbooks.unreadable)
    sheets = {
        tab: sheet_table(rows_df, tab, list(columns))
        for tab, columns in search.columns.items()
    }
    survey = settings.survey(sheets, search.questions, rules, database).stored(
        unreadable_questions_df.select("file_name", "question")
    )
    logs = {
        QUARANTINE_LOG: workbooks.unreadable,
        QUESTIONS_LOG: _with_response_counts(statuses_df, survey.kept()),
    }
    with StagingArea(spark, output).new_run(settings.file_format) as run:
        write_answers(survey, run, logs)
    return run


class _ColumnSearch:
    """Tracks the expected ``columns`` of each tab, by name, and their corresponding ``questions``."""

    def __init__(self, rules: RuleBook, main_tab: str):
        self._main_tab = main_tab
        self._unit_patterns = {
            r.field_name: r.argument
            for r in rules.transformations(SURVEY)
            if r.rule_type == "unit"
        }
        self._needs: list[tuple[int, str | None, list[int]]] = []
        key_columns = {name: heading for heading, name in KEY_HEADINGS.items()}
        self.columns = defaultdict(key_columns.copy, {main_tab: key_columns.copy()})
        self.questions: list[Question] = []

    def add(self, entry: Row) -> None:
        question_id = entry.question
        name = entry.question_name
        if not is_usable(entry):
            self._needs.append((question_id, None, []))
            return
        tab = get_block_tab_name(self._main_tab, entry.block_name, entry.is_repeat)
        unit_column = f"unit_{question_id}" if name in self._unit_patterns else None
        question = Question(
            question_id,
            name,
            entry.answer_type,
            tab,
            f"answer_{question_id}",
            entry.is_repeat == 1,
            (),
            unit_column,
        )
        columns = self.columns[tab]
        prefix = f"{self._main_tab}-{entry.block_name}-"
        columns[question.column] = prefix + name
        if unit_column:
            columns[unit_column] = prefix, self._unit_patterns[name]
        required_columns = question.event_column, question.column, unit_column
        self._needs.append(
            (
                question_id,
                tab,
                [
                    index
                    for index, column in enumerate(columns)
                    if column in required_columns
                ],
            )
        )
        self.questions.append(question)

    def statuses(self, workbooks: Unpacked) -> DataFrame:
        """Return the sheet name, read status and answer count for each readable file and question."""
        files_df = workbooks.file_names().join(
            workbooks.unreadable, "file_name", "left_anti"
        )
        requirements_df = create_local_df(
            files_df.sparkSession,
            self._needs,
            "question long, sheet_name string, places array<int>",
        )
        question_ids = F.lit([question_id for question_id, _, _ in self._needs]).cast(
            "array<bigint>"
        )
        file_questions_df = files_df.select(
            "file_name", F.explode(question_ids).alias("question")
        ).join(F.broadcast(requirements_df), "question")
        status_expr = f"""CASE WHEN sheet_name IS NULL THEN '{BAD_QUESTION}'
                          WHEN found IS NULL THEN '{MISSING_SHEET}'
                          WHEN exists(places, place -> NOT found[place]) THEN '{MISSING_COLUMN}'
                          ELSE '{READ}' END"""
        return (
            lookup_join(
                file_questions_df,
                workbooks.outlines.drop("headings"),
                ["file_name", "sheet_name"],
            )
            .withColumn("status", F.expr(status_expr))
            .withColumn("n_answers", F.expr(f"if(status = '{READ}', n_rows, 0)"))
            .select("file_name", "question", "sheet_name", "status", "n_answers")
        )


def _with_response_counts(statuses_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    totals_df = responses_df.groupBy("file_name", "question").agg(
        F.count("*").alias("n_responses"),
        F.count_distinct("event").alias("n_events"),
        F.expr("sum(if(family = 'numeric', abs(fixed_number), NULL)) AS numeric_total"),
    )
    return statuses_df.join(totals_df, ["file_name", "question"], "left").fillna(
        0, ["n_responses", "n_events"]
    )
