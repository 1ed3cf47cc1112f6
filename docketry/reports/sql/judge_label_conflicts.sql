WITH labels AS (
    SELECT
        ucid, sjid,
        CASE judge_label WHEN 'Article III Judge' THEN 'District Judge' ELSE judge_label END
            AS label,
        count(*) AS uses,
        min(mention_seq) AS first_seen
    FROM judge_mentions
    WHERE ucid IS NOT NULL AND sjid IS NOT NULL AND judge_label NOT IN ('Ambiguous', 'Inconclusive')
    GROUP BY ALL
)
SELECT
    ucid, sjid,
    sum(uses)::BIGINT AS mentions,
    count(*) AS distinct_labels,
    first(label ORDER BY first_seen) AS first_label,
    first(label ORDER BY uses DESC, first_seen) AS majority_label,
    max(uses) AS majority_mentions,
    first_label = majority_label AS first_is_majority
FROM labels
GROUP BY ucid, sjid
HAVING count(*) > 1
