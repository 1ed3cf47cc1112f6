-- Per label that is looked up, each district-court slot and the day a higher slot takes over.
-- uses: biography_slots, readable_dates
SELECT *, unnest(['Nondescript Judge', 'Article III Judge', 'District Judge']) AS judge_label
FROM (
    SELECT
        slots.* REPLACE (day AS fjc_commission_date),
        coalesce(min(day) OVER (
            PARTITION BY fjc_nid ORDER BY fjc_position_used
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        ), DATE 'infinity') AS outranked_on
    FROM biography_slots slots
    JOIN readable_dates ON date_text = slots.fjc_commission_date
    WHERE fjc_court_type = 'U.S. District Court'
)
