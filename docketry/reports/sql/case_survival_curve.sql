-- uses: current_cases
WITH lives AS (
    SELECT
        nature_suit_code, is_closed,
        CASE WHEN is_closed THEN duration_days ELSE download_timestamp::DATE - filing_date END
            AS age
    FROM current_cases
    WHERE in_pathways AND age >= 0
), steps AS (
    SELECT
        e.nature_suit_code, e.age AS age_days,
        count(*) AS at_risk,
        count(*) FILTER (l.is_closed AND l.age = e.age) AS ended
    FROM (SELECT DISTINCT nature_suit_code, age FROM lives WHERE is_closed) e
    JOIN lives l ON l.nature_suit_code IS NOT DISTINCT FROM e.nature_suit_code AND l.age >= e.age
    GROUP BY ALL
)
SELECT
    *,
    product(1 - ended / at_risk) OVER (PARTITION BY nature_suit_code ORDER BY age_days) AS survival
FROM steps
