-- Each judge of a case under the label of their first resolved mention, if it has one.
SELECT
    ucid, sjid,
    CASE judge_label WHEN 'Article III Judge' THEN 'District Judge' ELSE judge_label END AS label
FROM judge_mentions
WHERE ucid IS NOT NULL AND coalesce(judge_label, '') NOT IN ('Ambiguous', 'Inconclusive')
QUALIFY row_number() OVER (PARTITION BY ucid, sjid ORDER BY mention_seq) = 1
    AND judge_label IS NOT NULL
