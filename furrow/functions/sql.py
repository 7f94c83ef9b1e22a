"""Shared DuckDB SQL fragments for the reference queries.

Each package's ``sql`` module uses these to implement its queries over a dataset's tables,
independently of the Spark code. The tests compare the two implementations.
"""

_SPACE = (
    r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_CSV_FIELD = '("([^"]|"")*"|[^",]*)'


def trim_whitespace(cell: str) -> str:
    return f"regexp_replace({cell}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def trim_to_null(cell: str) -> str:
    return f"nullif({trim_whitespace(cell)}, '')"


def normalize_label(cell: str) -> str:
    return f"coalesce(lower({trim_to_null(cell)}), '(unknown)')"


def number(cell: str) -> str:
    text = trim_whitespace(cell)
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"""


def serial_to_timestamp(days: str) -> str:
    """Return SQL converting the numeric serial ``days`` to a timestamp in the years 1000 to 9999."""
    return f"""CASE WHEN {days} >= -328718 AND {days} < 2958464 THEN
        TIMESTAMP '1900-01-01' + to_days(floor({days})::INT)
        + to_seconds(round(({days} - floor({days})) * 86400e6)::BIGINT // 1000000) END"""


def clean_document(cell: str) -> str:
    digits = rf"replace(regexp_replace({trim_whitespace(cell)}, '\.0$', ''), '.', '')"
    return f"nullif(regexp_extract({digits}, '^[0-9]{{6,10}}$'), '')"


def current(sheet: str) -> str:
    return f"""(SELECT * FROM {sheet} QUALIFY row_number() OVER (
        PARTITION BY row_key ORDER BY file_name DESC, row_no DESC) = 1)"""


def positive_standard_value(cell: str, question_name: str) -> str:
    """Return SQL converting ``cell`` to standard units using ``<cell>_unit``; null unless positive."""
    return f"""nullif(greatest(0, {number(cell)} * (
        SELECT arg_max(argument::DOUBLE, rule_no) FROM rule_sheets
        WHERE table_name = 'survey' AND rule_type = 'multiply' AND only_if = 'unit'
          AND field_name = '{question_name}' AND match_text = {trim_whitespace(cell + "_unit")})), 0)"""


def answers(
    plots: str | None = "plot_sheet", applications: str | None = "fert_sheet"
) -> str:
    """Return the ``questions`` and ``answers`` CTEs for one or both sheets."""
    unpivot_sql = " UNION ALL ".join(
        f"""SELECT {is_repeat} AS is_repeat, * FROM (
                SELECT {trim_whitespace(event_col)} AS event, * EXCLUDE (parent_key) FROM {sheet})
            UNPIVOT INCLUDE NULLS (
                cell FOR heading IN (COLUMNS(* EXCLUDE (event, row_key, file_name, row_no))))"""
        for is_repeat, sheet, event_col in [
            (0, plots, "row_key"),
            (1, applications, "parent_key"),
        ]
        if sheet
    )
    return f"""
    cells AS ({unpivot_sql}),
    questions AS (
        SELECT q.id AS question, q.name, q.answer_type, b.is_repeat,
               b.name || '_' || q.name AS heading,
               CASE WHEN answer_type IN ('int', 'double') THEN 'numeric'
                    WHEN answer_type IN ('date', 'time', 'datetime') THEN 'date'
                    WHEN answer_type IN ('unique', 'multiple') THEN 'options'
                    WHEN answer_type = 'bool' THEN 'bool' ELSE 'text' END AS family,
               b.name || '_' || u.argument AS unit_heading
        FROM frm_questions q JOIN frm_blocks b ON q.block = b.id AND list_count(b.forms) > 0
        LEFT JOIN rule_sheets u
          ON u.table_name = 'survey' AND u.rule_type = 'unit' AND u.field_name = q.name),
    factors AS (
        SELECT field_name AS name, match_text AS raw_units,
               arg_max(argument::DOUBLE, rule_no) AS factor, arg_max(units, rule_no) AS units
        FROM rule_sheets WHERE table_name = 'survey' AND rule_type = 'multiply' AND only_if = 'unit'
        GROUP BY ALL),
    raw_answers AS (
        SELECT c.file_name, c.row_no, c.row_key, c.event, q.*,
               {trim_whitespace("c.cell")} AS raw_value, {number("c.cell")} AS raw_number,
               if(unit_heading IS NULL, '', {trim_whitespace("u.cell")}) AS raw_units
        FROM cells c JOIN questions q USING (is_repeat, heading)
        LEFT JOIN cells u ON u.is_repeat = c.is_repeat AND u.file_name = c.file_name
                         AND u.row_no = c.row_no AND u.heading = q.unit_heading),
    answers AS (
        SELECT *, if(unit_heading IS NULL, raw_number, raw_number * factor) AS standard_value
        FROM raw_answers LEFT JOIN factors USING (name, raw_units))"""


def answer_outcomes_cte(plots: str | None = "plot_sheet") -> str:
    """Extend :func:`answers` with a ``judged`` CTE adding ``error_text``, ``n_options`` and ``outcome``."""
    return f"""{answers(plots)},
    errors AS (
        SELECT file_name, row_no, question,
               string_agg(message || ', ', '' ORDER BY rule_type = 'reg_exp', rule_no) AS errors
        FROM (SELECT file_name, row_no, question, event, raw_value, raw_units FROM answers)
             UNPIVOT INCLUDE NULLS (tested FOR field_name IN (event, raw_value, raw_units))
        JOIN rule_sheets USING (field_name)
        WHERE sheet = 'validations' AND table_name = 'survey' AND only_if = ''
          AND CASE rule_type WHEN 'required' THEN coalesce(tested, '') = ''
                   WHEN 'reg_exp' THEN regexp_matches(tested, match_text) IS NOT TRUE END
        GROUP BY ALL),
    option_counts AS (
        SELECT question, name AS raw_value, count(*) AS n_options FROM frm_options GROUP BY ALL),
    judged AS (
        SELECT *, coalesce(errors, '') AS error_text, {serial_to_timestamp("raw_number")} AS fixed_time,
               CASE WHEN family = 'options' AND n_options IS NULL
                    THEN if(raw_value != '', 'unmatched choice', 'blank choice')
                    WHEN error_text != '' THEN 'invalid'
                    WHEN family = 'date' AND raw_value != '' AND fixed_time IS NULL THEN 'bad date'
                    ELSE 'kept' END AS outcome
        FROM answers LEFT JOIN errors USING (file_name, row_no, question)
        LEFT JOIN option_counts USING (question, raw_value))"""


# The ``staged`` CTE: each record with its parsed ``fields`` map, which is null if it is malformed.
STAGED_CTE = f"""
    split AS (
        SELECT *, string_split(replace(header_line, '"', ''), ',') AS header,
               list_transform(regexp_extract_all(',' || record_line, ',{_CSV_FIELD}', 1),
                   lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS parts
        FROM staged_lines),
    staged AS (
        SELECT *, CASE WHEN regexp_full_match(record_line, '{_CSV_FIELD}(,{_CSV_FIELD})*')
                        AND len(header) = len(parts) THEN map(header, parts) END AS fields
        FROM split)"""
