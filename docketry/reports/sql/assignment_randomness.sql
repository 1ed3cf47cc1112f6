-- uses: current_cases, assigned_judges
WITH observed AS (
    SELECT court, sjid, nature_suit_code, count(*) AS n
    FROM current_cases
    JOIN assigned_judges USING (ucid)
    WHERE in_pathways AND sjid IS NOT NULL AND nature_suit_code IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT
        court, sjid, nature_suit_code,
        coalesce(n, 0) AS seen,
        of_judge * of_code / total AS expected
    FROM (SELECT court, sum(n) AS total FROM observed GROUP BY ALL)
    JOIN (SELECT court, sjid, sum(n) AS of_judge FROM observed GROUP BY ALL) USING (court)
    JOIN (SELECT court, nature_suit_code, sum(n) AS of_code FROM observed GROUP BY ALL)
        USING (court)
    LEFT JOIN observed USING (court, sjid, nature_suit_code)
)
SELECT
    court,
    sum(seen)::BIGINT AS cases,
    count(DISTINCT sjid) AS judges,
    count(DISTINCT nature_suit_code) AS codes,
    sum(pow(seen - expected, 2) / expected) AS chi_square,
    (judges - 1) * (codes - 1) AS degrees_of_freedom
FROM cells
GROUP BY court
HAVING judges > 1 AND codes > 1
