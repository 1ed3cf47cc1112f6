-- uses: current_cases
WITH timed AS (
    SELECT *
    FROM current_cases
    WHERE in_settlement
        AND court IS NOT NULL AND nature_suit_code IS NOT NULL AND duration_days IS NOT NULL
)
SELECT
    c.ucid, c.court, c.nature_suit_code,
    other.ucid AS control_ucid,
    other.filing_date - c.filing_date AS filing_gap_days,
    c.duration_days - other.duration_days AS duration_gap_days
FROM timed c
LEFT JOIN timed other ON other.court = c.court AND other.nature_suit_code = c.nature_suit_code
    AND NOT other.has_pro_se_party AND abs(other.filing_date - c.filing_date) <= 180
WHERE c.has_pro_se_party
QUALIFY row_number() OVER (PARTITION BY c.ucid ORDER BY abs(filing_gap_days), other.ucid) = 1
