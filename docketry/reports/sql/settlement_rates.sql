-- uses: current_cases, assigned_judges
WITH labels AS (
    SELECT ucid, nullif(sum(CASE WHEN settled THEN 1 ELSE -1 END), 0) > 0 AS settled
    FROM (SELECT DISTINCT * FROM settlement_codings WHERE settled IS NOT NULL)
    GROUP BY ucid
), cases AS (
    SELECT
        nature_suit_code::VARCHAR AS suit, court, sjid, settled,
        avg(settled::INTEGER) OVER (PARTITION BY nature_suit_code) AS suit_rate
    FROM current_cases LEFT JOIN labels USING (ucid) LEFT JOIN assigned_judges USING (ucid)
    WHERE in_settlement
), counted AS (
    SELECT
        level, group_key, count(*) AS cases, count(settled) AS n,
        count(*) FILTER (settled) AS settled_cases, avg(settled::INTEGER) AS p,
        avg(suit_rate) FILTER (settled IS NOT NULL) AS expected_rate, 1.96::DOUBLE AS z
    FROM (
        SELECT
            unnest(['total', 'suit', 'court', 'judge']) AS level,
            unnest([NULL, suit, court, sjid]) AS group_key, settled, suit_rate
        FROM cases
    )
    GROUP BY level, group_key
), bounded AS (
    SELECT
        *, (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
        z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
    FROM counted
)
SELECT
    level, group_key, cases, n AS coded_cases, settled_cases, p AS settlement_rate,
    centre - margin AS rate_low, centre + margin AS rate_high, expected_rate
FROM bounded
