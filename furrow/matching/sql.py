"""Brute-force DuckDB reference queries that define the expected output of the matching jobs."""

from furrow.functions.sql import clean_document

ONE_DIGIT_MATCHES = f"""
WITH typed AS (
    SELECT {clean_document("farmer_doc")} AS typed_document, count(*) AS n_rows
    FROM visit_sheet GROUP BY 1),
stored AS (
    SELECT {clean_document("document")} AS stored_document, min(id) AS person_id
    FROM soc_people GROUP BY 1),
unknown AS (FROM typed ANTI JOIN stored ON typed_document = stored_document)
SELECT typed_document, stored_document,
       list_filter(range(1, 11), lambda i: typed_document[i] != stored_document[i])[1]::INT
       AS digit_no, person_id, n_rows
FROM unknown JOIN stored ON length(typed_document) = length(stored_document)
WHERE hamming(rpad(typed_document, 10, ' '), rpad(stored_document, 10, ' ')) = 1
"""

MERGED_PEOPLE = f"""
WITH people AS (
    SELECT id, if(clean IS NULL, id, min(id) OVER (PARTITION BY clean)) AS survivor_id,
           (SELECT count(*) FROM far_farms WHERE farmer = p.id) AS farms_before
    FROM (SELECT id, {clean_document("document")} AS clean FROM soc_people) p)
SELECT *, if(id = survivor_id, sum(farms_before) OVER (PARTITION BY survivor_id), 0)::BIGINT
          AS farms_after
FROM people
"""

PHONE_CLUSTERS = f"""
WITH RECURSIVE ties AS (
    SELECT DISTINCT {clean_document("cell")} AS document,
           regexp_replace(typed, '[^0-9]', '', 'g') AS phone
    FROM (SELECT document AS cell, phone AS typed FROM soc_people
          UNION ALL SELECT farmer_doc, farmer_phone FROM visit_sheet)
    WHERE document IS NOT NULL),
linking AS (
    FROM ties WHERE length(phone) = 10 AND phone != '0000000000'
    QUALIFY count(*) OVER (PARTITION BY phone) <= 5),
edges AS (SELECT a.document AS near, b.document AS far FROM linking a JOIN linking b USING (phone)),
reach AS (
    SELECT document, document AS reached FROM ties
    UNION SELECT document, far FROM reach JOIN edges ON near = reached)
SELECT document, min(reached) AS cluster_key, count(*) AS cluster_size FROM reach GROUP BY document
"""

NEARBY_FARMS = """
WITH farms AS (
    FROM far_farms WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                     AND NOT (latitude = 0 AND longitude = 0))
SELECT a.id AS id_a, b.id AS id_b,
       2 * 6371000 * asin(least(1, sqrt(
           pow(sin(radians(a.latitude - b.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS metres,
       (a.ext_id = b.ext_id) IS TRUE AS same_code, (a.farmer = b.farmer) IS TRUE AS same_farmer
FROM farms a JOIN farms b ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001
WHERE a.id < b.id AND metres <= 50
"""
