"""DuckDB SQL equivalents of the reports."""

from furrow.functions.sql import (
    answers,
    clean_document,
    current,
    normalize_label,
    trim_to_null,
    positive_standard_value,
    trim_whitespace,
)

_PLOTS = f"""
    plots AS (
        SELECT row_key, parent_key, general_crop,
               {positive_standard_value("general_area", "area")} AS area_m2,
               {positive_standard_value("harvest_amount", "amount")} AS harvest_kg
        FROM {current("plot_sheet")})"""

EVENT_TABLE = f"""
WITH {_PLOTS},
applied AS (
    SELECT parent_key, count(*) AS n, sum(kg) AS fertilizer_kg
    FROM (SELECT parent_key, {positive_standard_value("fertilizer_amount", "amount")} AS kg
          FROM {current("fert_sheet")})
    GROUP BY parent_key)
SELECT p.row_key AS event, {clean_document("farmer_doc")} AS farmer_doc,
       {trim_whitespace("farmer_state")} AS farmer_state, {trim_whitespace("general_crop")} AS crop,
       area_m2, harvest_kg, harvest_kg * 10000 / area_m2 AS yield_kg_ha,
       coalesce(n, 0) AS n_applications, fertilizer_kg,
       fertilizer_kg * 10000 / area_m2 AS fertilizer_kg_ha
FROM plots p LEFT JOIN {current("visit_sheet")} v ON v.row_key = p.parent_key
LEFT JOIN applied a ON a.parent_key = p.row_key
"""

REGIONAL_YIELDS = f"""
WITH {_PLOTS},
harvests AS (
    SELECT {normalize_label("general_crop")} AS crop, {normalize_label("farmer_country")} AS country_name,
           {normalize_label("farmer_state")} AS state_name, area_m2, harvest_kg
    FROM plots p LEFT JOIN {current("visit_sheet")} v ON v.row_key = p.parent_key
    WHERE area_m2 > 0 AND harvest_kg > 0)
SELECT crop, country_name, state_name,
       CASE WHEN country_name IS NULL THEN 'all' WHEN state_name IS NULL THEN 'country'
            ELSE 'state' END AS grain,
       count(*) AS n_events, sum(area_m2) / 10000 AS hectares, sum(harvest_kg) / 1000 AS tonnes,
       tonnes / hectares AS tonnes_per_ha
FROM harvests GROUP BY crop, ROLLUP (country_name, state_name)
"""

OPTION_SHARES = f"""
WITH {answers(current("plot_sheet"), current("fert_sheet"))},
chosen AS (
    SELECT o.id, question, event FROM answers JOIN frm_options o USING (question)
    WHERE list_contains(
        if(answer_type = 'multiple', string_split_regex(raw_value, ' +'), [raw_value]), o.name))
SELECT o.id AS option_id, o.question, o.name AS option_name, count(c.id) AS n_answers,
       count(DISTINCT event) AS n_events,
       n_events / (SELECT nullif(count(DISTINCT event), 0) FROM chosen WHERE question = o.question)
       AS event_share
FROM frm_options o LEFT JOIN chosen c USING (id)
WHERE o.question IN (SELECT question FROM questions WHERE family = 'options')
GROUP BY o.id, o.question, o.name
"""

SCORECARD = f"""
WITH {answers(current("plot_sheet"), None)},
plots AS (
    SELECT parent_key, count(DISTINCT row_key) AS n_plots, count(*) AS n_answers,
           count(*) FILTER (coalesce(raw_value, '') = '') AS n_blank
    FROM {current("plot_sheet")} JOIN answers USING (row_key) GROUP BY parent_key)
SELECT {clean_document("tech_doc")} AS tech_doc,
       date_trunc('month', submitted_at)::DATE AS month_start, count(*) AS n_visits,
       count(DISTINCT {clean_document("farmer_doc")}) AS n_farmers,
       coalesce(sum(p.n_plots), 0)::BIGINT AS n_plots,
       coalesce(sum(p.n_blank), 0)::BIGINT AS n_blank,
       sum(p.n_blank) / sum(p.n_answers) AS blank_share
FROM {current("visit_sheet")} v LEFT JOIN plots p ON p.parent_key = v.row_key GROUP BY 1, 2
"""

BACK_CHECKS = f"""
SELECT row_key, technician AS tech_doc,
       row_number() OVER (PARTITION BY technician ORDER BY sha256(row_key)) AS draw_no,
       count(*) OVER (PARTITION BY technician) AS n_visits,
       {trim_whitespace("farmer_phone")} AS farmer_phone
FROM (SELECT *, {clean_document("tech_doc")} AS technician FROM {current("visit_sheet")})
QUALIFY draw_no <= ceil(n_visits / 20)
"""

FARM_COVERAGE = f"""
WITH visits AS (SELECT {trim_whitespace("farm_code")} AS code, submitted_at FROM visit_sheet)
SELECT m.id AS municipality_id, m.name AS municipality_name, s.name AS state_name,
       c.name AS country_name, count(DISTINCT ext_id) AS n_farms,
       count(DISTINCT code) AS n_visited, max(submitted_at) AS last_visit
FROM con_places m
LEFT JOIN con_places s ON s.id = m.parent AND s.table_name = 'con_states'
LEFT JOIN con_places c ON c.id = s.parent AND c.table_name = 'con_countries'
LEFT JOIN soc_people p ON p.municipality = m.id
LEFT JOIN far_farms f ON f.farmer = p.id
LEFT JOIN visits ON code = ext_id
WHERE m.table_name = 'con_municipalities' GROUP BY ALL
"""

CONTACT_HISTORY = f"""
WITH visits AS (
    SELECT {clean_document("farmer_doc")} AS document, submitted_at, row_key,
           {trim_to_null("farmer_phone")} AS phone, {trim_to_null("farmer_town")} AS town
    FROM {current("visit_sheet")} WHERE document IS NOT NULL AND submitted_at IS NOT NULL),
marked AS (
    SELECT *, lag([phone, town]) OVER (PARTITION BY document ORDER BY submitted_at, row_key)
              IS DISTINCT FROM [phone, town] AS starts
    FROM visits),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY document ORDER BY submitted_at, row_key))::INT
              AS version_no
    FROM marked)
SELECT document, version_no, phone, town, count(*) AS n_visits, min(submitted_at) AS valid_from,
       lead(min(submitted_at)) OVER (PARTITION BY document ORDER BY version_no) AS valid_to
FROM numbered GROUP BY document, version_no, phone, town
"""
