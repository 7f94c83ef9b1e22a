"""Survey form questions and their mapping to answer columns in the export sheets."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from furrow.schema import FAMILY_BY_TYPE, PLOTS
from furrow.session import collect_metadata
from furrow.sources.database import Database

logger = logging.getLogger(__name__)

# Tab names have a length limit, so a repeat block's name is truncated to this many characters.
_BLOCK_LETTERS = 4


@dataclass(frozen=True)
class Question:
    """A question that has a column in an export sheet."""

    id: int
    name: str
    answer_type: str | None
    sheet: str
    column: str
    is_repeat: bool
    # All columns of the question's block, in sheet order. Unit rules select from these.
    block_columns: tuple[str, ...]
    # The unit column, if already resolved.
    unit_column: str | None = None

    @property
    def family(self) -> str:
        return FAMILY_BY_TYPE.get(self.answer_type, "text")

    @property
    def event_column(self) -> str:
        """The production event key column: the parent's key for repeat rows, else the row's own."""
        return "parent_key" if self.is_repeat else "row_key"


def build_form_catalog(blocks_df: DataFrame, questions_df: DataFrame) -> DataFrame:
    """Return one row per form and question, excluding questions in unknown or unused blocks."""
    block_forms_df = blocks_df.selectExpr(
        "id AS block",
        "name AS block_name",
        "is_repeat",
        "explode(array_compact(forms)) AS form",
    )
    return questions_df.join(block_forms_df, "block").selectExpr(
        "form.id AS form_id",
        "form.name AS form_name",
        "block_name",
        "is_repeat",
        "id AS question",
        "name AS question_name",
        "answer_type",
    )


def read_database_catalog(database: Database) -> DataFrame:
    """Build the form catalog from a database's form tables.

    The relational schema has no ``forms`` array column. It links blocks to ``frm_forms`` through
    the ``frm_blocks_forms`` junction table, and stores ``is_repeat`` and ``answer_type`` as
    ``repeat`` and ``type``.
    """
    blocks_df = database.read("frm_blocks")
    questions_df = database.read("frm_questions")
    if "forms" not in blocks_df.columns:
        forms_df = database.read("frm_forms").selectExpr(
            "id AS form", "array((id, name)) AS forms"
        )
        block_forms_df = database.read("frm_blocks_forms").selectExpr(
            "block AS id", "form"
        )
        blocks_df = blocks_df.selectExpr("id", "name", "int(`repeat`) AS is_repeat")
        blocks_df = blocks_df.join(block_forms_df, "id").join(forms_df, "form")
    return build_form_catalog(
        blocks_df, questions_df.withColumnRenamed("type", "answer_type")
    )


def read_all_questions(database: Database) -> DataFrame:
    """Read the questions of all existing blocks, including blocks that no form uses."""
    blocks = database.read("frm_blocks").withColumnRenamed("repeat", "is_repeat")
    questions = database.read("frm_questions").withColumnRenamed("type", "answer_type")
    return questions.join(
        blocks.selectExpr("id AS block", "name AS block_name", "is_repeat"), "block"
    ).selectExpr(
        "id AS question",
        "name AS question_name",
        "answer_type",
        "block_name",
        "int(is_repeat) AS is_repeat",
    )


def get_block_tab_name(main_tab: str, block_name: str, is_repeat: bool) -> str:
    """Return the name of the export tab that holds a block's answers."""
    return f"{main_tab}-{block_name[:_BLOCK_LETTERS]}" if is_repeat else main_tab


def is_usable(entry: Row) -> bool:
    """Check whether a catalog row has the metadata needed to locate its answer column."""
    return entry.is_repeat in (0, 1) and None not in (
        entry.block_name,
        entry.question_name,
    )


def survey_questions(
    catalog_df: DataFrame,
    sheet_columns: Mapping[str, Sequence[str]],
    main_sheet: str = PLOTS,
) -> list[Question]:
    """Return the distinct catalog questions that have a ``<block>_<question>`` column.

    Non-repeat blocks are looked up in ``main_sheet``, and repeat blocks in all other child sheets.
    Skipped questions are logged as warnings.
    """
    repeat_sheets = [
        name
        for name, columns in sheet_columns.items()
        if name != main_sheet and "parent_key" in columns
    ]
    questions_by_id = {}
    invalid_ids = set()
    missing_ids = set()
    for entry in collect_metadata(catalog_df, "questions"):
        column = f"{entry.block_name}_{entry.question_name}"
        candidate_sheets = repeat_sheets if entry.is_repeat else [main_sheet]
        sheet = next(
            (
                name
                for name in candidate_sheets
                if column in sheet_columns.get(name, ())
            ),
            None,
        )
        if not is_usable(entry):
            invalid_ids.add(entry.question)
        elif sheet is None:
            missing_ids.add(entry.question)
        else:
            block_cols = tuple(
                name
                for name in sheet_columns[sheet]
                if name.startswith(f"{entry.block_name}_")
            )
            questions_by_id[entry.question] = Question(
                entry.question,
                entry.question_name,
                entry.answer_type,
                sheet,
                column,
                entry.is_repeat == 1,
                block_cols,
            )
    if invalid_ids:
        logger.warning(
            "questions %s are skipped: a name is null, or repeat is not 0 or 1",
            sorted(invalid_ids),
        )
    if missing_ids:
        logger.warning(
            "questions %s are skipped: they have no column in %s",
            sorted(missing_ids),
            list(sheet_columns),
        )
    return [questions_by_id[question_id] for question_id in sorted(questions_by_id)]
