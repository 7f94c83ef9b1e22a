"""DuckDB SQL equivalents of the translation jobs."""

from furrow.functions.sql import (
    STAGED_CTE,
    answers,
    answer_outcomes_cte,
    serial_to_timestamp,
    trim_whitespace,
)


def responses(plots_table: str | None = "plot_sheet") -> str:
    """Build a query for the five response tables combined, optionally including plot sheet answers."""
    return f"""
WITH {answer_outcomes_cte(plots_table)},
kept AS (
    SELECT *, if(family = 'date', coalesce(strftime(fixed_time, '%Y-%m-%d %H:%M:%S'), raw_value),
                 raw_value) AS shown
    FROM judged WHERE outcome = 'kept')
SELECT family, event, kept.question, shown AS raw_value,
       if(family IN ('date', 'bool', 'text'), shown, NULL) AS fixed_text,
       if(family = 'numeric', raw_number * coalesce(factor, 1), NULL) AS fixed_number,
       o.id AS option_id,
       if(family = 'numeric', raw_units, NULL) AS raw_units,
       if(family = 'numeric', coalesce(units, ''), NULL) AS fixed_units
FROM kept LEFT JOIN frm_options o
  ON o.question = if(family = 'options', kept.question, NULL) AND o.name = kept.raw_value
"""


RESPONSES = responses()

QUESTION_CATALOG = """
SELECT form.id AS form_id, form.name AS form_name, b.name AS block_name, is_repeat,
       q.id AS question, q.name AS question_name, answer_type
FROM frm_questions q JOIN (SELECT *, unnest(forms) AS form FROM frm_blocks) b ON q.block = b.id
WHERE form IS NOT NULL
"""

NUMERIC_RESPONSES = f"""
WITH {answer_outcomes_cte()}
SELECT event, question, raw_value, raw_number * coalesce(factor, 1) AS fixed_value, raw_units,
       coalesce(units, '') AS fixed_units, 1 AS validated
FROM judged WHERE family = 'numeric' AND error_text = ''
"""

# Engines format doubles differently, so converted values are returned in a separate numeric column.
COMBINED_ANSWERS = f"""
WITH {answer_outcomes_cte()}
SELECT event, raw_value, a.question,
       if(factor IS NULL, coalesce(o.id::VARCHAR, raw_value), NULL) AS fixed_value,
       raw_units, coalesce(units, '') AS fixed_units, 1 AS validated,
       raw_number * factor AS converted
FROM judged a LEFT JOIN frm_options o
  ON o.question = if(family = 'options', a.question, NULL) AND o.name = raw_value
WHERE outcome = 'kept'
"""

DATES_BY_BOTH_EPOCHS = f"""
WITH {answers()}
SELECT file_name, row_no, question, event, raw_value, {serial_to_timestamp("raw_number")} AS default_time,
       default_time - INTERVAL 2 DAY AS spreadsheet_time
FROM answers WHERE family = 'date' AND raw_value != ''
"""

FLAGGED_ANSWERS = f"""
WITH {answer_outcomes_cte()}
SELECT file_name, row_no, question, event, family, raw_value, (error_text = '')::INT AS validated,
       error_text
FROM judged
"""

DROPPED_ANSWERS = f"""
WITH {answer_outcomes_cte()}
SELECT file_name, row_no, question, event, raw_value, outcome AS reason,
       if(outcome = 'invalid', error_text, NULL) AS error_text
FROM judged WHERE outcome NOT IN ('kept', 'blank choice')
"""

SPLIT_CHOICES = f"""
WITH {answers()},
choices AS (
    SELECT DISTINCT file_name, row_no, question,
           unnest(string_split_regex(raw_value, ' +')) AS choice, event
    FROM answers WHERE answer_type = 'multiple' AND raw_value != '')
SELECT *, (SELECT min(id) FROM frm_options o WHERE o.question = c.question AND name = choice)
          AS option_id
FROM choices c
"""

FLAT_SHEETS = f"""
SELECT f.file_name, f.row_no AS fert_row, p.row_no AS plot_row, v.row_no AS visit_row,
       {trim_whitespace("farmer_doc")} AS farmer_doc, {trim_whitespace("farm_code")} AS farm_code,
       {trim_whitespace("general_crop")} AS general_crop,
       {trim_whitespace("fertilizer_product")} AS fertilizer_product,
       {trim_whitespace("fertilizer_amount")} AS fertilizer_amount
FROM fert_sheet f
LEFT JOIN plot_sheet p ON p.file_name = f.file_name AND p.row_key = f.parent_key
LEFT JOIN visit_sheet v ON v.file_name = p.file_name AND v.row_key = p.parent_key
"""

CLASSIFIED_FARMS = f"""
WITH arriving AS (
    SELECT {trim_whitespace("farmer_doc")} AS farmer_doc, {trim_whitespace("farm_code")} AS farm_code,
           count(*) AS n_rows
    FROM visit_sheet GROUP BY 1, 2),
stored AS (
    SELECT f.id, document, ext_id FROM far_farms f LEFT JOIN soc_people p ON p.id = f.farmer)
SELECT farmer_doc, farm_code, if(min(id) IS NULL, 'new', 'updates') AS folder, min(id) AS farm_id,
       n_rows
FROM arriving LEFT JOIN stored
  ON document IS NOT DISTINCT FROM farmer_doc AND ext_id IS NOT DISTINCT FROM farm_code
GROUP BY farmer_doc, farm_code, n_rows
"""

UPSERTED_PEOPLE = f"""
WITH {STAGED_CTE},
latest AS (
    SELECT fields['document'] AS document, fields FROM staged
    WHERE table_name = 'soc_people' AND fields['document'] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY document ORDER BY file_name DESC, line_no DESC) = 1),
merged AS (
    SELECT id, document, updated, [name, last_name, sex, phone] AS was,
           [coalesce(fields['name'], name), coalesce(fields['last_name'], last_name),
            coalesce(fields['sex'], sex), coalesce(fields['phone'], phone)] AS now,
           CASE WHEN id IS NULL THEN 'inserted'
                WHEN was IS DISTINCT FROM now THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM soc_people FULL JOIN latest USING (document))
SELECT coalesce(id, (SELECT coalesce(max(id), 0) FROM soc_people)
                    + row_number() OVER (PARTITION BY outcome ORDER BY document)) AS id,
       document, now[1] AS name, now[2] AS last_name, now[3] AS sex, now[4] AS phone,
       if(outcome = 'unchanged', updated, TIMESTAMP '2025-01-01') AS updated, outcome
FROM merged
"""

SORTED_EXPORT = """
SELECT row_number() OVER (ORDER BY farmer_doc NULLS LAST, farm_code NULLS LAST, file_name, row_no)
       AS record_no, farmer_doc, farm_code, file_name, row_no, farm_name, remarks
FROM visit_sheet
"""
