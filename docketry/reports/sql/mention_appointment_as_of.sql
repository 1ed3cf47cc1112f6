-- uses: current_cases, docket_entries, appointment_periods
SELECT
    mention_seq, m.ucid, m.sjid, day AS entry_date, nid AS fjc_nid, fjc_position_used,
    day - fjc_commission_date AS tenure_days
FROM judge_mentions m
LEFT JOIN judge_crosswalk USING (sjid)
LEFT JOIN current_cases c ON c.ucid = m.ucid
LEFT JOIN docket_entries e ON e.file_path = c.file_path AND place = docket_index
LEFT JOIN appointment_periods p ON p.fjc_nid = nid AND p.judge_label = m.judge_label
    AND fjc_commission_date <= day AND day < outranked_on
WHERE docket_source = 'line_entry'
    AND m.judge_label IN ('Nondescript Judge', 'Article III Judge', 'District Judge')
