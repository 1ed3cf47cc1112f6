-- uses: readable_dates
SELECT *
FROM (
    SELECT
        file_path,
        unnest([
            'filing_date', 'terminating_date', 'download_timestamp',
            'first_entry_date', 'last_entry_date'
        ]) AS field,
        ucid,
        unnest([
            filing_date, terminating_date, download_timestamp,
            docket[1].date_filed, docket[-1].date_filed
        ]) AS raw_value
    FROM case_documents
)
WHERE trim(raw_value, e' \t\r\n') != '' AND raw_value NOT IN (SELECT date_text FROM readable_dates)
