-- uses: scope_checks
WITH steps AS (
    SELECT cohort_name, unnest(range(7)) AS step_no, unnest([
        'all', 'case_type', 'min_date', 'max_date', 'closed_only', 'exclude_courts',
        'exclude_nos_codes'
    ]) AS step
    FROM cohort_scopes
), failures AS (
    SELECT cohort_name, file_path, [n FOR n IN range(1, 7) IF NOT passed[n]] AS failed
    FROM scope_checks
)
SELECT
    cohort_name, step_no, step,
    count(file_path) FILTER (coalesce(failed[1], 7) > step_no) AS remaining,
    count(file_path) FILTER (failed[1] = step_no) AS removed,
    count(file_path) FILTER (failed = [step_no]) AS removed_only_here
FROM steps
LEFT JOIN failures USING (cohort_name)
GROUP BY ALL
