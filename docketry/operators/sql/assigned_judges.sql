-- Each case's first assignment in a header.
SELECT ucid, judge_label, sjid, nid AS fjc_nid
FROM judge_mentions
LEFT JOIN judge_crosswalk USING (sjid)
WHERE ucid IS NOT NULL
    AND _entity_extraction_method = 'assigned_judge' AND docket_source = 'header_metadata'
QUALIFY row_number() OVER (PARTITION BY ucid ORDER BY mention_seq) = 1
