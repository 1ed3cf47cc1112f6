-- uses: global_index_build
WITH fields AS (
    SELECT
        d.court,
        unnest(['filing_date', 'terminating_date', 'download_timestamp', 'nature_suit']) AS field,
        coalesce(trim(
            unnest([d.filing_date, d.terminating_date, d.download_timestamp, d.nature_suit]),
            e' \t\r\n'
        ), '') = '' AS is_missing,
        unnest([
            i.filing_date IS NULL, i.terminating_date IS NULL,
            i.download_timestamp IS NULL, i.nature_suit_code IS NULL
        ]) AS is_null
    FROM case_documents d
    JOIN global_index_build i USING (file_path)
)
SELECT
    court, field,
    count(*) AS documents,
    count(*) FILTER (is_missing) AS missing,
    count(*) FILTER (is_null AND NOT is_missing) AS unreadable,
    (documents - missing - unreadable) / documents AS usable_share
FROM fields
GROUP BY court, field
