-- uses: current_cases, assigned_judges, appointment_periods
SELECT
    court,
    CASE
        WHEN j.ucid IS NULL THEN 'no_assigned_judge'
        WHEN coalesce(j.judge_label, '')
            NOT IN ('Nondescript Judge', 'Article III Judge', 'District Judge') THEN 'other_label'
        WHEN j.fjc_nid IS NULL THEN 'no_fjc_id'
        WHEN bios.nid IS NULL THEN 'no_biography'
        WHEN last_entry_date IS NULL THEN 'no_cutoff'
        WHEN fjc_position_used IS NULL THEN 'no_slot'
        ELSE 'found'
    END AS outcome,
    count(*) AS cases,
    count(*) / sum(count(*)) OVER (PARTITION BY court) AS share
FROM current_cases c
LEFT JOIN assigned_judges j ON j.ucid = c.ucid
LEFT JOIN judge_bios bios ON bios.nid = j.fjc_nid
LEFT JOIN appointment_periods p ON p.fjc_nid = j.fjc_nid AND p.judge_label = j.judge_label
    AND fjc_commission_date <= last_entry_date AND last_entry_date < outranked_on
WHERE in_pathways
GROUP BY court, outcome
