-- uses: merged_cases, current_cases, checked_files, readable_dates
WITH dockets AS (
    SELECT
        ucid, 'added' AS change,
        from_json(body -> 'docket', '[{"date_filed": "VARCHAR", "docket_text": "VARCHAR"}]') AS docket
    FROM merged_cases JOIN checked_files USING (file_path)
    WHERE is_crawled
    UNION ALL
    SELECT ucid, 'removed', docket
    FROM case_documents
    WHERE file_path IN (SELECT file_path FROM current_cases)
        AND ucid IN (SELECT ucid FROM merged_cases WHERE is_crawled)
), entries AS (
    SELECT
        ucid, change, docket_index, day AS entry_date, docket_text,
        row_number() OVER (PARTITION BY ucid, change, day, docket_text ORDER BY docket_index) AS nth
    FROM (
        SELECT
            ucid, change, generate_subscripts(docket, 1) - 1 AS docket_index,
            unnest(docket).date_filed AS date_text, unnest(docket).docket_text AS docket_text
        FROM dockets
    )
    LEFT JOIN readable_dates USING (date_text)
)
SELECT * EXCLUDE (nth)
FROM entries
QUALIFY count(*) OVER (PARTITION BY ucid, entry_date, docket_text, nth) = 1
