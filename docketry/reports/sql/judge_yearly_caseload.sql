-- uses: current_cases, assigned_judges
SELECT
    sjid, year(filing_date) AS filing_year, judge_name,
    count(*) AS cases,
    count(*) FILTER (case_type = 'cv') AS civil_cases,
    count(*) FILTER (is_closed) AS closed_cases,
    count(*) FILTER (has_pro_se_party) AS pro_se_cases,
    median(duration_days) AS median_days
FROM current_cases
JOIN assigned_judges USING (ucid)
LEFT JOIN judge_crosswalk USING (sjid)
WHERE sjid IS NOT NULL AND filing_date IS NOT NULL
GROUP BY ALL
