-- uses: current_cases, merged_cases
SELECT
    later.ucid,
    CASE WHEN later.in_settlement THEN 'entered' ELSE 'left' END AS movement,
    CASE
        WHEN earlier.ucid IS NULL THEN 'new_case'
        WHEN later.is_closed > earlier.is_closed THEN 'closed'
        WHEN later.is_closed < earlier.is_closed THEN 'reopened'
        WHEN later.nature_suit_code IS DISTINCT FROM earlier.nature_suit_code THEN 'recoded'
        ELSE 'other'
    END AS reason,
    earlier.nature_suit_code AS old_code,
    later.nature_suit_code AS new_code
FROM merged_cases later
LEFT JOIN current_cases earlier ON earlier.ucid = later.ucid
WHERE later.in_settlement != coalesce(earlier.in_settlement, false)
