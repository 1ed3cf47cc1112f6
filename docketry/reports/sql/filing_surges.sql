-- uses: current_cases
WITH weeks AS (
    SELECT
        court, nature_suit_code, date_trunc('week', filing_date)::DATE AS week_start,
        count(*) AS filings
    FROM current_cases
    WHERE court IS NOT NULL AND nature_suit_code IS NOT NULL AND filing_date IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, coalesce(sum(earlier.filings), 0) / 52 AS baseline
FROM weeks w
LEFT JOIN weeks earlier ON earlier.court = w.court AND earlier.nature_suit_code = w.nature_suit_code
    AND w.week_start - earlier.week_start BETWEEN 7 AND 52 * 7
GROUP BY ALL
HAVING w.filings >= 3 AND w.filings * 52 > 10 * coalesce(sum(earlier.filings), 0)
