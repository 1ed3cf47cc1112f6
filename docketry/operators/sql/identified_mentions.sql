-- Every mention as a project stores it.
SELECT
    mention_seq, ucid, judge_label, _entity_extraction_method, docket_source, sjid, nid AS fjc_nid
FROM judge_mentions
LEFT JOIN judge_crosswalk USING (sjid)
