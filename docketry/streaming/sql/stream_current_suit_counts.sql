-- uses: all_index_rows
SELECT nature_suit_code, count(*) AS cases, count(*) FILTER (has_pro_se_party) AS pro_se_cases
FROM (
    SELECT *
    FROM all_index_rows
    WHERE is_crawled AND ucid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ucid ORDER BY download_timestamp DESC NULLS LAST, file_path DESC
    ) = 1
)
WHERE in_settlement AND nature_suit_code IS NOT NULL
GROUP BY nature_suit_code
