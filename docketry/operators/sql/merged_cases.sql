-- Each case's latest download in the archive or the crawl, which wins ties.
-- uses: all_index_rows
SELECT *, bool_or(NOT is_crawled) OVER (PARTITION BY ucid) AS was_archived
FROM all_index_rows
WHERE ucid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ucid ORDER BY download_timestamp DESC NULLS LAST, is_crawled DESC, file_path DESC
) = 1
