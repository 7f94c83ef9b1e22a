"""DuckDB reference queries that define the expected audit results."""

from furrow.functions.sql import (
    STAGED_CTE,
    answers,
    current,
    answer_outcomes_cte,
    trim_to_null,
    number,
    serial_to_timestamp,
)

_SHEETS = ("visit_sheet", "plot_sheet", "fert_sheet")

# All stored foreign keys and parent keys that a dependency rule can reference.
_STORED_CTE = """
    stored AS (
        SELECT table_name, id, 'parent' AS field_name, parent AS parent_id,
               'name' AS key_name, name AS key_value FROM con_places
        UNION ALL SELECT 'soc_people', id, 'municipality', municipality, 'document', document
        FROM soc_people
        UNION ALL SELECT 'far_farms', id, 'farmer', farmer, 'ext_id', ext_id FROM far_farms)"""

SHEET_LINKS = """
WITH sheets AS (
    SELECT 1 AS level, 'visit_sheet' AS sheet_name, file_name, row_key, NULL AS parent_key
    FROM visit_sheet
    UNION ALL SELECT 2, 'plot_sheet', file_name, row_key, parent_key FROM plot_sheet
    UNION ALL SELECT 3, 'fert_sheet', file_name, row_key, parent_key FROM fert_sheet),
marked AS (
    SELECT *, file_name > min(file_name) OVER (PARTITION BY level, row_key) AS seen_before,
           EXISTS (FROM sheets p WHERE p.level = s.level - 1 AND p.file_name = s.file_name
                                   AND p.row_key = s.parent_key) AS has_parent,
           EXISTS (FROM sheets c WHERE c.level = s.level + 1 AND c.file_name = s.file_name
                                   AND c.parent_key = s.row_key) AS has_child
    FROM sheets s)
SELECT sheet_name, file_name, count(*) AS n_rows, count(DISTINCT row_key) AS n_keys,
       count(DISTINCT row_key) FILTER (seen_before) AS n_reexported,
       if(level > 1, count(*) FILTER (NOT has_parent), NULL) AS n_orphans,
       if(level < 3, count(*) FILTER (NOT has_child), NULL) AS n_childless
FROM marked GROUP BY level, sheet_name, file_name
"""

_TEXT_CELLS = " UNION ALL ".join(
    f"""SELECT '{sheet}' AS sheet_name, row_key, file_name, row_no, column_name, cell FROM {sheet}
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
            COLUMNS(lambda c: c NOT IN ('row_key', 'file_name', 'row_no', 'submitted_at'))))"""
    for sheet in _SHEETS
)

CHANGED_CELLS = f"""
SELECT sheet_name, file_name, row_no, column_name, row_key,
       lag(file_name) OVER copies AS previous_file,
       lag({trim_to_null("cell")}) OVER copies AS old_value, {trim_to_null("cell")} AS new_value
FROM ({_TEXT_CELLS})
WINDOW copies AS (PARTITION BY sheet_name, row_key, column_name ORDER BY file_name, row_no)
QUALIFY previous_file IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

CROP_CALENDAR = f"""
WITH seasons AS (
    SELECT row_key AS event, ({serial_to_timestamp("sowing")})::DATE AS sown,
           ({serial_to_timestamp("harvest")})::DATE AS harvested
    FROM (SELECT row_key, {number("sowing_date")} AS sowing, {number("harvest_date")} AS harvest
          FROM {current("plot_sheet")})),
applications AS (
    SELECT parent_key AS event, ({serial_to_timestamp("applied")})::DATE AS day
    FROM (SELECT parent_key, {number("fertilizer_applied")} AS applied
          FROM {current("fert_sheet")}))
SELECT event, sown, harvested, (harvested - sown)::INT AS season_days, count(day) AS n_dated,
       count(*) FILTER (day < sown) AS n_before_sowing,
       count(*) FILTER (day > harvested) AS n_after_harvest
FROM seasons LEFT JOIN applications USING (event) GROUP BY event, sown, harvested
"""

ANSWER_RECONCILIATION = f"""
WITH {answer_outcomes_cte()}
SELECT file_name, question, count(*) AS n_answers,
       count(*) FILTER (outcome = 'blank choice') AS n_blank_choice,
       count(*) FILTER (outcome = 'unmatched choice') AS n_unmatched,
       count(*) FILTER (outcome = 'invalid') AS n_invalid,
       count(*) FILTER (outcome = 'bad date') AS n_bad_date,
       count(*) FILTER (outcome = 'kept') AS n_kept,
       sum(if(outcome = 'kept', if(family = 'options', n_options, 1), 0))::BIGINT AS n_responses
FROM judged GROUP BY ALL
"""

UNIT_USAGE = f"""
WITH {answers()}
SELECT question, raw_units, factor, units AS fixed_units, count(*) AS n_answers,
       count(DISTINCT event) AS n_events,
       count(*) / sum(count(*)) OVER (PARTITION BY question) AS answer_share
FROM answers WHERE unit_heading IS NOT NULL AND raw_number IS NOT NULL
GROUP BY question, raw_units, factor, units
"""

SUGGESTED_OPTIONS = f"""
WITH {answers()},
misses AS (
    SELECT question, raw_value, count(*) AS n_answers FROM answers a
    WHERE answer_type = 'unique' AND raw_value != '' AND NOT EXISTS (
        FROM frm_options o WHERE o.question = a.question AND o.name = a.raw_value)
    GROUP BY ALL),
-- DuckDB counts edits of bytes, so other characters than the options' ASCII become one byte.
measured AS (
    SELECT question, raw_value, id AS option_id, name AS option_name,
           levenshtein(regexp_replace(lower(raw_value), '[^[:ascii:]]', '~', 'g'), lower(name))::INT
           AS distance
    FROM misses JOIN frm_options USING (question) WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY question, raw_value ORDER BY distance, id) = 1)
SELECT * FROM misses LEFT JOIN measured USING (question, raw_value)
"""

OUTLIERS = f"""
WITH {answers(current("plot_sheet"), current("fert_sheet"))},
numbers AS (FROM answers WHERE family = 'numeric' AND standard_value IS NOT NULL),
quartiles AS (
    SELECT question, quantile_cont(standard_value, 0.25) AS lower,
           quantile_cont(standard_value, 0.75) AS upper
    FROM numbers GROUP BY ALL)
SELECT row_key, question, standard_value, lower - 3 * (upper - lower) AS low_fence,
       upper + 3 * (upper - lower) AS high_fence
FROM numbers JOIN quartiles USING (question)
WHERE standard_value NOT BETWEEN low_fence AND high_fence
"""

DUPLICATE_PARENT_KEYS = f"""
WITH {STAGED_CTE}, {_STORED_CTE},
rules AS (FROM rule_sheets WHERE sheet = 'dependencies'),
mentions AS (
    SELECT rule_no, key_value, 'stored' AS kind
    FROM rules JOIN stored s ON s.table_name = ref_table AND key_name = ref_field
    UNION ALL SELECT rule_no, fields[ref_field], 'staged'
    FROM rules JOIN staged s ON s.table_name = ref_table WHERE folder = 'new'
    UNION ALL SELECT rule_no, fields[field_name], 'child'
    FROM rules JOIN staged USING (table_name) WHERE folder = 'new')
SELECT rule_no, key_value, table_name AS child_table, ref_table AS parent_table,
       count(*) FILTER (kind = 'stored') AS n_stored, count(*) FILTER (kind = 'staged') AS n_staged,
       count(*) FILTER (kind = 'child') AS n_children
FROM mentions JOIN rules USING (rule_no) WHERE key_value IS NOT NULL
GROUP BY ALL HAVING n_stored + n_staged > 1
"""

BROKEN_REFERENCES = f"""
WITH {_STORED_CTE}
SELECT rule_no, id, table_name, field_name, parent_id,
       if(parent_id IS NULL, 'null', 'dangling') AS problem
FROM stored s JOIN rule_sheets USING (table_name, field_name)
WHERE sheet = 'dependencies'
  AND NOT EXISTS (FROM stored p WHERE p.table_name = ref_table AND p.id = s.parent_id)
"""

PEOPLE_CHANGES = f"""
WITH {STAGED_CTE},
latest AS (
    SELECT fields['document'] AS document, header, fields FROM staged
    WHERE table_name = 'soc_people' AND folder = 'updates'
    QUALIFY row_number() OVER (PARTITION BY document ORDER BY file_name DESC, line_no DESC) = 1),
people AS (
    SELECT p.id, document, p.name, last_name, sex, phone, birth_year::VARCHAR AS birth_year,
           m.name AS municipality
    FROM soc_people p
    LEFT JOIN con_places m ON m.id = p.municipality AND m.table_name = 'con_municipalities')
SELECT id AS person_id, field_name, document, nullif(stored, '') AS old_value,
       fields[field_name] AS new_value,
       CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'cleared'
            ELSE 'changed' END AS change_kind
FROM people UNPIVOT INCLUDE NULLS (stored FOR field_name IN (COLUMNS(* EXCLUDE (id, document))))
JOIN latest USING (document)
WHERE list_contains(header, field_name) AND old_value IS DISTINCT FROM new_value
"""
