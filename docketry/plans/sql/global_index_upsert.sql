-- uses: merged_cases
SELECT
    ucid,
    * EXCLUDE (ucid, is_crawled, was_archived, in_pathways, in_settlement),
    CASE WHEN NOT is_crawled THEN 'kept' WHEN was_archived THEN 'updated' ELSE 'inserted' END
        AS merge_action
FROM merged_cases
