-- uses: checked_files
SELECT file_path, unnest(CASE
    WHEN NOT on_case_path THEN ['ignored_path']
    WHEN body IS NULL THEN ['malformed']
    ELSE [
        'missing:' || key FOR key IN [
            'ucid', 'court', 'case_type', 'filing_date', 'terminating_date', 'download_timestamp',
            'nature_suit', 'case_flags', 'docket', 'parties', 'is_multi', 'case_system_id',
            'download_url', 'n_docket_reports'
        ] IF NOT list_contains(json_keys(body), key)
    ] || [
        'null:' || key FOR key IN ['ucid', 'case_flags', 'docket', 'parties']
        IF json_type(body, key) = 'NULL'
    ]
END) AS problem, received_at
FROM checked_files
