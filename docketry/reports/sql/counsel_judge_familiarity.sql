-- uses: current_cases, listed_parties, assigned_judges
WITH appearances AS (
    SELECT DISTINCT ucid, lawyer, sjid, filing_date
    FROM current_cases
    JOIN (SELECT file_path, litigant, unnest(lawyers) AS lawyer FROM listed_parties)
        USING (file_path)
    LEFT JOIN assigned_judges USING (ucid)
    WHERE filing_date IS NOT NULL AND lawyer != '' AND lawyer IS DISTINCT FROM litigant
)
SELECT
    a.ucid, a.lawyer, a.sjid,
    count(earlier.ucid) AS prior_cases,
    CASE WHEN a.sjid IS NOT NULL THEN count(*) FILTER (earlier.sjid = a.sjid) END
        AS prior_with_judge,
    min(a.filing_date - earlier.filing_date) FILTER (earlier.sjid = a.sjid) AS days_since_judge
FROM appearances a
LEFT JOIN appearances earlier ON earlier.lawyer = a.lawyer AND earlier.filing_date < a.filing_date
GROUP BY a.ucid, a.lawyer, a.sjid
