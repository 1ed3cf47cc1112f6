-- uses: global_index_build
SELECT
    CASE grouping(circuit, court, filing_year)
        WHEN 0 THEN 'year' WHEN 1 THEN 'court' WHEN 3 THEN 'circuit' ELSE 'total'
    END AS level,
    circuit, court, filing_year,
    count(*) AS cases,
    count(*) FILTER (is_closed) AS closed_cases,
    count(*) FILTER (has_pro_se_party) AS pro_se_cases,
    sum(num_entries)::BIGINT AS entries,
    avg(num_parties) AS mean_parties
FROM (SELECT *, year(filing_date) AS filing_year FROM global_index_build)
GROUP BY ROLLUP (circuit, court, filing_year)
HAVING count(*) > 0
