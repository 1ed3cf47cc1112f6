-- uses: counted_judges
WITH cells AS (
    SELECT ucid, 'judge_count_' || replace(lower(label), ' ', '_') AS column_name, count(*) AS n
    FROM counted_judges
    GROUP BY ALL
)
SELECT ucid, column_name, coalesce(n, 0) AS judge_count
FROM (SELECT DISTINCT ucid FROM cells)
CROSS JOIN (SELECT DISTINCT column_name FROM cells)
LEFT JOIN cells USING (ucid, column_name)
