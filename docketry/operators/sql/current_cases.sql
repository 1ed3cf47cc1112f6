-- Each archived case's latest download.
-- uses: all_index_rows
SELECT
    *,
    CASE WHEN terminating_date >= filing_date THEN terminating_date - filing_date END
        AS duration_days,
    count(*) OVER (PARTITION BY ucid) AS num_documents
FROM all_index_rows
WHERE NOT is_crawled AND ucid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ucid ORDER BY download_timestamp DESC NULLS LAST, file_path DESC
) = 1
