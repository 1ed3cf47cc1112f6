-- uses: current_cases, assigned_judges
WITH cases AS (
    SELECT ucid, sjid, filing_date, terminating_date, is_closed
    FROM current_cases
    JOIN assigned_judges USING (ucid)
    WHERE sjid IS NOT NULL AND filing_date IS NOT NULL
        AND (NOT is_closed OR duration_days IS NOT NULL)
)
SELECT
    c.ucid, c.sjid, c.filing_date,
    count(*) FILTER (NOT earlier.is_closed OR earlier.terminating_date > c.filing_date)
        AS pending_cases,
    count(*) FILTER (c.filing_date - earlier.filing_date <= 90) AS recent_filings
FROM cases c
LEFT JOIN cases earlier ON earlier.sjid = c.sjid AND earlier.filing_date < c.filing_date
GROUP BY c.ucid, c.sjid, c.filing_date
