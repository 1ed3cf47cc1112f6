-- The per-case judge table of each preset, of the refreshed settlement project and of each
-- user-defined cohort.
-- uses: all_index_rows, merged_cases, scope_checks
-- uses: usual_judge_counts, assigned_judges, appointment_periods
WITH members AS (
    SELECT 'defined' AS kind, cohort_name, ucid, last_entry_date
    FROM scope_checks WHERE list_bool_and(passed)
    UNION ALL
    SELECT 'pathways', NULL, ucid, last_entry_date
    FROM all_index_rows WHERE in_pathways AND NOT is_crawled
    UNION ALL
    SELECT 'settlement', NULL, ucid, last_entry_date
    FROM all_index_rows WHERE in_settlement AND NOT is_crawled
    UNION ALL
    SELECT 'refreshed', NULL, ucid, last_entry_date FROM merged_cases WHERE in_settlement
), cutoffs AS (
    SELECT kind, cohort_name, ucid, max(last_entry_date) AS cutoff FROM members GROUP BY ALL
)
SELECT
    kind, cohort_name, counts.*, j.* EXCLUDE (ucid),
    p.* EXCLUDE (fjc_nid, judge_label, outranked_on)
FROM cutoffs
JOIN usual_judge_counts counts ON counts.ucid = cutoffs.ucid
LEFT JOIN assigned_judges j ON j.ucid = cutoffs.ucid
LEFT JOIN appointment_periods p ON p.fjc_nid = j.fjc_nid AND p.judge_label = j.judge_label
    AND fjc_commission_date <= cutoff AND cutoff < outranked_on
