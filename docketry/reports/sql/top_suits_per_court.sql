-- uses: pathways_case_index
SELECT
    court,
    row_number() OVER (PARTITION BY court ORDER BY cases DESC, nature_suit_code) AS suit_rank,
    nature_suit_code,
    cases,
    cases / sum(cases) OVER (PARTITION BY court) AS court_share,
    sum(cases) OVER (PARTITION BY nature_suit_code) / sum(cases) OVER () AS national_share
FROM (
    SELECT court, nature_suit_code, count(*) AS cases
    FROM pathways_case_index
    WHERE court IS NOT NULL AND nature_suit_code IS NOT NULL
    GROUP BY ALL
)
QUALIFY suit_rank <= 5
