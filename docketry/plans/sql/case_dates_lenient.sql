-- uses: global_index_build
SELECT
    file_path, filing_date, terminating_date, first_entry_date, last_entry_date, download_timestamp
FROM global_index_build
