-- uses: settlement_case_index
SELECT
    nature_suit_code,
    count(*) AS count,
    row_number() OVER (ORDER BY count(*) DESC, nature_suit_code) AS suit_rank
FROM settlement_case_index
WHERE nature_suit_code IS NOT NULL
GROUP BY nature_suit_code
