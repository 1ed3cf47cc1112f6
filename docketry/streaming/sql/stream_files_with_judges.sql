-- uses: crawl_index
SELECT file_path, mention_seq, ucid, court, filing_date, sjid, judge_label
FROM crawl_index
JOIN judge_mentions USING (ucid)
WHERE _entity_extraction_method = 'assigned_judge' AND docket_source = 'header_metadata'
