SELECT 'repeated_case' AS problem, ucid AS key_value, count(*) AS row_count
FROM case_documents GROUP BY ucid HAVING count(ucid) > 1
UNION ALL
SELECT 'unknown_court', court, count(*)
FROM case_documents ANTI JOIN courts ON court = abbreviation WHERE court IS NOT NULL GROUP BY court
UNION ALL
SELECT 'case_without_mention', ucid, count(*)
FROM case_documents ANTI JOIN judge_mentions USING (ucid) WHERE ucid IS NOT NULL GROUP BY ucid
UNION ALL
SELECT 'mention_without_case', ucid, count(*)
FROM judge_mentions ANTI JOIN case_documents USING (ucid) WHERE ucid IS NOT NULL GROUP BY ucid
UNION ALL
SELECT 'unknown_judge', sjid, count(*)
FROM judge_mentions ANTI JOIN judge_crosswalk USING (sjid) WHERE sjid IS NOT NULL GROUP BY sjid
UNION ALL
SELECT 'missing_biography', nid::VARCHAR, count(*)
FROM judge_crosswalk ANTI JOIN judge_bios USING (nid) WHERE nid IS NOT NULL GROUP BY nid
UNION ALL
SELECT 'shared_biography', nid::VARCHAR, count(*)
FROM judge_crosswalk GROUP BY nid HAVING count(nid) > 1
