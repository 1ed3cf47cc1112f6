-- uses: registered_cohort_cases
WITH memberships AS (
    SELECT list(DISTINCT cohort_name) AS cohorts
    FROM registered_cohort_cases
    WHERE ucid IS NOT NULL
    GROUP BY ucid
), compared AS (
    SELECT
        a.cohort_name AS cohort_a, b.cohort_name AS cohort_b,
        list_contains(cohorts, a.cohort_name) AS in_a, list_contains(cohorts, b.cohort_name) AS in_b
    FROM cohort_scopes a
    JOIN cohort_scopes b ON a.cohort_name < b.cohort_name
    LEFT JOIN memberships ON true
)
SELECT
    cohort_a, cohort_b,
    count(*) FILTER (in_a AND in_b) AS in_both,
    count(*) FILTER (in_a AND NOT in_b) AS only_a,
    count(*) FILTER (in_b AND NOT in_a) AS only_b,
    in_both / nullif(in_both + only_a + only_b, 0) AS jaccard
FROM compared
GROUP BY cohort_a, cohort_b
