WITH RECURSIVE links AS (
    SELECT ucid, unnest(list_append(related_cases, lead_case_id)) AS other FROM case_documents
), edges AS (
    SELECT ucid AS source, other AS target FROM links WHERE ucid != other
    UNION
    SELECT other, ucid FROM links WHERE ucid != other
), documented AS (
    SELECT DISTINCT ucid FROM case_documents WHERE ucid IS NOT NULL
), reached AS (
    SELECT ucid, ucid AS node FROM documented
    UNION
    SELECT ucid, target FROM reached JOIN edges ON source = node
)
SELECT
    reached.ucid,
    min(documented.ucid) AS family_id,
    count(documented.ucid) AS family_size,
    count(*) - count(documented.ucid) AS undocumented_ids
FROM reached
LEFT JOIN documented ON documented.ucid = node
GROUP BY reached.ucid
