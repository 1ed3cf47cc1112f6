-- uses: current_cases
SELECT
    ucid, file_path, court, case_type, filing_date, terminating_date, download_timestamp,
    last_entry_date, num_entries, has_pro_se_party, nature_suit_code, is_closed, duration_days,
    num_documents
FROM current_cases
