WITH seats AS (
    SELECT ucid, sjid, count(*) OVER (PARTITION BY sjid) AS cases
    FROM judge_mentions
    WHERE ucid IS NOT NULL AND sjid IS NOT NULL
        AND coalesce(judge_label, '') NOT IN ('Ambiguous', 'Inconclusive')
    GROUP BY ucid, sjid
)
SELECT
    a.sjid AS sjid_a, b.sjid AS sjid_b, count(*) AS shared_cases,
    a.cases AS cases_a, b.cases AS cases_b,
    count(*) / (a.cases + b.cases - count(*)) AS jaccard
FROM seats a
JOIN seats b ON a.ucid = b.ucid AND a.sjid < b.sjid
GROUP BY a.sjid, b.sjid, a.cases, b.cases
