"""Unpivot wide survey sheets to one row per answer and build the five response tables.

Every step here is a projection, a generator or a join with the form's options, so the answers
themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from furrow.form import Question
from furrow.functions.casts import stringify
from furrow.functions.cells import (
    finite_or_null,
    literal,
    parse_number,
    fast_trim_sql,
    quoted,
)
from furrow.functions.serials import (
    DEFAULT_EPOCH,
    is_valid_date_serial,
    serial_to_timestamp,
)
from furrow.operators.dedup import get_latest_rows
from furrow.operators.joins import union_all
from furrow.operators.units import UnitConversions
from furrow.operators.validation import accumulate_errors
from furrow.rules import SURVEY, RuleBook
from furrow.schema import EXPORT_ORDER
from furrow.session import collect_metadata, create_local_df, create_empty_df

NO_RULES = RuleBook([])

# Possible outcomes for an answer, in order of precedence.
BLANK_CHOICE = "blank choice"
UNMATCHED_CHOICE = "unmatched choice"
INVALID = "invalid"
BAD_DATE = "bad date"
KEPT = "kept"

ANSWER_SCHEMA = (
    "file_name string, row_no bigint, event string, question bigint, family string,"
    " raw_value string, raw_units string"
)
# Fields available to survey validation rules.
ANSWER_FIELDS = (
    "event",
    "raw_value",
    "question",
    "fixed_value",
    "raw_units",
    "fixed_units",
)


def unpivot_answers(
    sheets: Mapping[str, DataFrame],
    questions: Sequence[Question],
    rules: RuleBook = NO_RULES,
) -> DataFrame:
    """Unpivot to one row per sheet row and question, scanning each sheet once.

    Null and duplicate answers are preserved. The output follows :data:`ANSWER_SCHEMA`.
    """
    if not questions:
        return _empty_dataframe(sheets, ANSWER_SCHEMA)
    return union_all(
        _unpivot_sheet(sheets[name], group, rules)
        for name, group in group_questions_by_sheet(questions).items()
    )


def _unpivot_sheet(
    sheet: DataFrame, questions: Sequence[Question], rules: RuleBook
) -> DataFrame:
    def build_lookup_sql(values: list[str]) -> str:
        # Use a constant when all values are equal, so Spark can prune steps for other families.
        return (
            values[0]
            if len(set(values)) == 1
            else f"array({', '.join(values)})[_index]"
        )

    unit_cases = "".join(
        f" WHEN _index = {index} THEN {quoted(unit_column)}"
        for index, question in enumerate(questions)
        if (unit_column := _units(rules, question).column)
    )
    values_sql = ", ".join(
        f"string({quoted(question.column)})" for question in questions
    )
    # Trim in a second generator so Spark does not inline the expression into every downstream filter.
    trim_expr = f"inline(array(({fast_trim_sql('_cell')}, {fast_trim_sql('_unit')})))"
    return (
        sheet.withColumn("event", F.expr(fast_trim_sql(questions[0].event_column)))
        .selectExpr("*", f"posexplode(array({values_sql})) AS (_index, _cell)")
        .withColumn(
            "_unit", F.expr(f"CASE{unit_cases} ELSE '' END" if unit_cases else "''")
        )
        .selectExpr(
            *EXPORT_ORDER,
            "event",
            f"{build_lookup_sql([f'{question.id}L' for question in questions])} AS question",
            f"{build_lookup_sql([literal(question.family) for question in questions])} AS family",
            f"{trim_expr} AS (raw_value, raw_units)",
        )
    )


def get_current_sheets(
    sheets: Mapping[str, DataFrame], questions: Sequence[Question]
) -> Mapping[str, DataFrame]:
    """Return the latest export of each sheet row, with only the columns needed for ``questions``."""
    latest_sheets = {}
    for name, group in group_questions_by_sheet(questions).items():
        columns = {group[0].event_column, *(question.column for question in group)} - {
            "row_key"
        }
        latest_sheets[name] = get_latest_rows(
            sheets[name], *EXPORT_ORDER, *map(quoted, sorted(columns))
        )
    return latest_sheets or sheets


def get_standard_values(
    sheets: Mapping[str, DataFrame],
    questions: Sequence[Question],
    rules: RuleBook,
    latest_only: bool = False,
) -> DataFrame:
    """Return ``row_key``, ``question`` and the non-null ``standard_value`` of numeric answers.

    If ``latest_only`` is set, use only the latest export of each sheet row.
    """
    numeric_by_sheet = group_questions_by_sheet(
        filter_questions_by_family(questions, "numeric")
    )
    if not numeric_by_sheet:
        return _empty_dataframe(
            sheets, "row_key string, question bigint, standard_value double"
        )
    dfs = []
    for name, group in numeric_by_sheet.items():
        values = F.array(*(_units(rules, q).standard_value(q.column) for q in group))
        values = values.alias("standard_value")
        df = (
            get_latest_rows(sheets[name], values)
            if latest_only
            else sheets[name].select("*", values)
        )
        question_ids = (
            F.lit([question.id for question in group])
            .cast("array<bigint>")
            .alias("question")
        )
        dfs.append(
            df.select("row_key", F.inline(F.arrays_zip(question_ids, "standard_value")))
        )
    return union_all(dfs).filter("standard_value IS NOT NULL")


def broadcast_question_stats(stats: DataFrame) -> DataFrame:
    """Collect per-question statistics with a size check and mark them for broadcast.

    A shuffle join would send all answers to a question to a single task.
    """
    rows = collect_metadata(stats, "questions")
    return F.broadcast(
        create_local_df(stats.sparkSession, rows, stats.schema.toNullable().toDDL())
    )


def group_questions_by_sheet(
    questions: Sequence[Question],
) -> dict[str, list[Question]]:
    """Group questions by sheet name, omitting sheets with no questions."""
    sheet_names = dict.fromkeys(question.sheet for question in questions)
    return {
        name: [question for question in questions if question.sheet == name]
        for name in sheet_names
    }


def filter_questions_by_family(
    questions: Sequence[Question], family: str
) -> list[Question]:
    """Return the questions in ``family``, so the subsequent scan reads only that family's columns."""
    return [question for question in questions if question.family == family]


def convert_units(
    answers: DataFrame, questions: Sequence[Question], rules: RuleBook
) -> DataFrame:
    """Add ``raw_number``, ``factor``, ``fixed_number`` and ``fixed_units``.

    If a unit has no conversion factor, the value is left unconverted and ``fixed_units`` is ``''``.
    """
    cases = " ".join(
        f"WHEN question = {question.id} THEN {units.factors_sql()}"
        for question in questions
        if (units := _units(rules, question)).conversions
    )
    factors = f"CASE {cases} END" if cases else UnitConversions().factors_sql()
    return answers.withColumns(
        {
            "raw_number": parse_number(F.col("raw_value")),
            "factor": F.expr(f"({factors})[raw_units].factor"),
            "fixed_units": F.expr(f"coalesce(({factors})[raw_units].units, '')"),
        }
    ).withColumn(
        "fixed_number", finite_or_null(F.expr("raw_number * coalesce(factor, 1D)"))
    )


def split_choices(answers: DataFrame, questions: Sequence[Question]) -> DataFrame:
    """Explode each non-blank answer to a ``multiple`` question into one row per distinct choice."""
    multi_select_ids = [
        question.id for question in questions if question.answer_type == "multiple"
    ]
    choices = F.when(
        F.col("question").isin(multi_select_ids) & F.col("raw_value").isNotNull(),
        F.array_distinct(F.split("raw_value", " +")),
    ).otherwise(F.array("raw_value"))
    return answers.withColumn("raw_value", F.explode(choices))


def lookup_options(answers: DataFrame, options: DataFrame) -> DataFrame:
    """Add ``option_id`` by matching ``raw_value`` against the question's option names.

    Returns one row per match, or a row with a null id if there is none. ``first_match`` marks
    exactly one row per answer, the one with the lowest id.
    """
    option_lookup = options.selectExpr(
        "question",
        "name AS raw_value",
        "'options' AS family",
        "id AS option_id",
        "id = min(id) OVER (PARTITION BY question, name) AS first_match",
    )
    joined = answers.join(option_lookup, ["family", "question", "raw_value"], "left")
    return joined.withColumn("first_match", F.expr("first_match IS NOT FALSE"))


def with_fixed_value(answers: DataFrame) -> DataFrame:
    """Add ``fixed_value`` as a string: the option id, the converted number, or else the raw value."""
    fixed_value = F.when(F.isnull("factor"), F.col("raw_value")).otherwise(
        stringify("fixed_number", DoubleType())
    )
    if "option_id" in answers.columns:
        fixed_value = F.coalesce(F.expr("string(option_id)"), fixed_value)
    return answers.withColumn("fixed_value", fixed_value)


def flag_validated(answers: DataFrame, rules: RuleBook) -> DataFrame:
    """Apply survey validations, adding ``fixed_value`` (string), ``error_text`` and ``validated``."""
    checked = accumulate_errors(
        with_fixed_value(answers), rules.validations(SURVEY), ANSWER_FIELDS
    )
    return checked.withColumn("validated", F.expr("int(error_text = '')"))


def with_fixed_time(answers: DataFrame, epoch: date = DEFAULT_EPOCH) -> DataFrame:
    """Add ``fixed_time``, which is null except for date answers."""
    fixed_time = F.when(
        F.expr("family = 'date'"), serial_to_timestamp(F.col("raw_number"), epoch)
    )
    return answers.withColumn("fixed_time", fixed_time)


def with_outcome(answers: DataFrame, epoch: date = DEFAULT_EPOCH) -> DataFrame:
    """Add ``fixed_time`` for date answers, and the ``outcome`` of every answer."""
    outcome = f"""
        CASE WHEN family = 'options' AND option_id IS NULL
             THEN if(raw_value != '', '{UNMATCHED_CHOICE}', '{BLANK_CHOICE}')
             WHEN error_text != '' THEN '{INVALID}'
             WHEN family = 'date' AND raw_value != '' AND NOT is_serial THEN '{BAD_DATE}'
             ELSE '{KEPT}' END
    """
    parsed = with_fixed_time(answers, epoch).withColumn(
        "is_serial", is_valid_date_serial(F.col("raw_number"), epoch)
    )
    return parsed.withColumn("outcome", F.expr(outcome))


def to_response_rows(answers: DataFrame, family: str) -> DataFrame:
    """Project one family's answers onto the schema of its response table."""
    timestamp_sql = "coalesce(string(fixed_time), raw_value)"
    columns_by_family = {
        "numeric": [
            "raw_value",
            "question",
            "fixed_number AS fixed_value",
            "raw_units",
            "fixed_units",
            "validated",
        ],
        "date": [
            f"{timestamp_sql} AS raw_value",
            "question",
            f"{timestamp_sql} AS fixed_value",
            "validated",
        ],
        "options": ["raw_value AS value", "question", "option_id AS option"],
    }
    default_columns = ["raw_value", "question", "raw_value AS fixed_value", "validated"]
    return answers.selectExpr("event", *columns_by_family.get(family, default_columns))


def _empty_dataframe(sheets: Mapping[str, DataFrame], schema: str) -> DataFrame:
    last_sheet_name = list(sheets)[-1]
    return create_empty_df(sheets[last_sheet_name].sparkSession, schema)


def _units(rules: RuleBook, question: Question) -> UnitConversions:
    return UnitConversions.from_rules(
        rules, question.name, question.block_columns, question.unit_column
    )
