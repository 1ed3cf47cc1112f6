WITH entries AS (
    SELECT ucid, docket_index::BIGINT AS place, arg_min(sjid, mention_seq) AS sjid
    FROM judge_mentions
    WHERE docket_source = 'line_entry' AND judge_label IN ('District Judge', 'Article III Judge')
        AND ucid IS NOT NULL AND sjid IS NOT NULL AND docket_index IS NOT NULL
    GROUP BY ucid, docket_index
), islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY ucid ORDER BY place)
            - row_number() OVER (PARTITION BY ucid, sjid ORDER BY place) AS island
    FROM entries
)
SELECT
    ucid,
    row_number() OVER (PARTITION BY ucid ORDER BY min(place)) AS spell_no,
    sjid,
    min(place) AS first_index,
    max(place) AS last_index,
    count(*) AS entries
FROM islands
GROUP BY ucid, sjid, island
