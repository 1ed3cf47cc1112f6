-- The archived documents and the crawl's sound files, in one shape.
-- uses: checked_files
SELECT
    false AS is_crawled, file_path, ucid, court, case_type, case_name, nature_suit,
    filing_date, terminating_date, download_timestamp,
    [entry.date_filed FOR entry IN docket] AS entry_dates,
    parties,
    list_contains(case_flags, 'CLOSED') AS is_flagged
FROM case_documents
UNION ALL
SELECT
    true, file_path, body ->> 'ucid', body ->> 'court', body ->> 'case_type', body ->> 'case_name',
    body ->> 'nature_suit', body ->> 'filing_date', body ->> 'terminating_date',
    body ->> 'download_timestamp',
    [entry.date_filed FOR entry IN from_json(body -> 'docket', '[{"date_filed": "VARCHAR"}]')],
    from_json(
        body -> 'parties',
        '[{"name": "VARCHAR", "party_type": "VARCHAR", "counsel": [{"name": "VARCHAR"}]}]'
    ),
    CASE json_type(body, 'case_flags')
        WHEN 'VARCHAR' THEN contains(body ->> 'case_flags', 'CLOSED')
        WHEN 'ARRAY' THEN list_contains(body ->> '$.case_flags[*]', 'CLOSED')
    END
FROM checked_files
WHERE body IS NOT NULL
