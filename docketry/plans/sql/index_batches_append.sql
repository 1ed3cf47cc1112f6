-- uses: global_index_build, crawl_index, checked_files
SELECT
    strftime(received_at, '%Y-%m') AS batch, file_path, ucid, filing_date, num_entries, is_closed,
    body ->> 'jurisdiction' AS jurisdiction
FROM crawl_index
JOIN checked_files USING (file_path)
UNION ALL
SELECT 'archive', file_path, ucid, filing_date, num_entries, is_closed, NULL
FROM global_index_build
