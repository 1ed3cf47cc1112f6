-- uses: current_cases
WITH RECURSIVE links AS (
    SELECT c.ucid AS source, lead_case_id AS target
    FROM current_cases c
    JOIN case_documents USING (file_path)
    WHERE lead_case_id != c.ucid
), walks AS (
    SELECT DISTINCT target AS node, target AS root, 0::BIGINT AS hops
    FROM links
    WHERE target NOT IN (SELECT source FROM links)
    UNION ALL
    SELECT source, root, hops + 1 FROM walks JOIN links ON target = node
)
SELECT
    ucid,
    CASE WHEN source IS NULL THEN ucid ELSE root END AS root_ucid,
    CASE WHEN source IS NULL THEN 0 ELSE walks.hops END AS hops,
    CASE
        WHEN source IS NULL THEN 'own'
        WHEN root IS NULL THEN 'cycle'
        WHEN root IN (SELECT ucid FROM current_cases) THEN 'resolved'
        ELSE 'undocumented'
    END AS status
FROM current_cases
LEFT JOIN links ON source = ucid
LEFT JOIN walks ON node = ucid
