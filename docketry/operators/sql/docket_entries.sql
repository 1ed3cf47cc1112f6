-- Every archived docket entry with its zero-based place and its date, null if unreadable.
-- uses: readable_dates
SELECT file_path, ucid, place, day
FROM (
    SELECT
        file_path, ucid,
        generate_subscripts(docket, 1) - 1 AS place,
        unnest(docket).date_filed AS date_text
    FROM case_documents
)
LEFT JOIN readable_dates USING (date_text)
