-- uses: current_cases, usual_judge_counts, assigned_judges, appointment_periods
SELECT
    c.ucid, court, circuit, pending_cases_civil, filing_date, last_entry_date, duration_days,
    nature_suit_code, num_entries, num_parties, has_pro_se_party,
    coalesce(COLUMNS('^judge_count_'), 0),
    j.judge_label, sjid, j.fjc_nid, fjc_position_used, fjc_party_of_appointing_pres,
    fjc_commission_date, fjc_gender, fjc_race_or_ethnicity
FROM current_cases c
LEFT JOIN usual_judge_counts counts ON counts.ucid = c.ucid
LEFT JOIN assigned_judges j ON j.ucid = c.ucid
LEFT JOIN appointment_periods p ON p.fjc_nid = j.fjc_nid AND p.judge_label = j.judge_label
    AND fjc_commission_date <= last_entry_date AND last_entry_date < outranked_on
WHERE in_settlement
