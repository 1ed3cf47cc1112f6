-- uses: court_dimension_build, current_cases
WITH published AS (
    SELECT
        court,
        unnest(['cv', 'cr']) AS case_type,
        unnest([pending_cases_civil, pending_cases_criminal]) AS published_pending
    FROM court_dimension_build
), pending AS (
    SELECT ucid, court, case_type
    FROM current_cases
    WHERE filing_date <= DATE '2018-03-31'
        AND (NOT is_closed OR terminating_date > DATE '2018-03-31')
)
SELECT
    court, case_type, count(ucid) AS indexed_pending, published_pending,
    count(ucid) / nullif(published_pending, 0) AS coverage
FROM published
LEFT JOIN pending USING (court, case_type)
GROUP BY court, case_type, published_pending
