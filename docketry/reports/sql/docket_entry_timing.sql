-- uses: docket_entries
SELECT
    file_path, ucid,
    count(*) AS active_days,
    max(day) - min(day) AS span_days,
    max(gap) AS longest_gap_days,
    first(day ORDER BY gap DESC, day) FILTER (gap IS NOT NULL) AS longest_gap_start,
    1 + count(*) FILTER (gap > 30) AS bursts
FROM (
    SELECT *, lead(day) OVER (PARTITION BY file_path ORDER BY day) - day AS gap
    FROM (SELECT DISTINCT file_path, ucid, day FROM docket_entries WHERE day IS NOT NULL)
)
GROUP BY file_path, ucid
