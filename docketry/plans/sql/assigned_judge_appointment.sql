-- uses: global_index_build, assigned_judges, appointment_periods
SELECT j.*, p.* EXCLUDE (fjc_nid, judge_label, outranked_on)
FROM assigned_judges j
LEFT JOIN (SELECT ucid, max(last_entry_date) AS cutoff FROM global_index_build GROUP BY ucid) c
    ON c.ucid = j.ucid
LEFT JOIN appointment_periods p ON p.fjc_nid = j.fjc_nid AND p.judge_label = j.judge_label
    AND fjc_commission_date <= cutoff AND cutoff < outranked_on
