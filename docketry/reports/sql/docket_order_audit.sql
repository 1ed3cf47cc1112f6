-- uses: docket_entries
SELECT
    file_path, ucid,
    first(day ORDER BY place) AS first_entry_date,
    last(day ORDER BY place) AS last_entry_date,
    min(day) AS earliest_date,
    max(day) AS latest_date,
    count(*) - count(day) AS unreadable_entries,
    count(*) FILTER (day < day_before) AS backward_steps
FROM (
    SELECT *, lag(day IGNORE NULLS) OVER (PARTITION BY file_path ORDER BY place) AS day_before
    FROM docket_entries
)
GROUP BY file_path, ucid
HAVING first_entry_date IS DISTINCT FROM earliest_date
    OR last_entry_date IS DISTINCT FROM latest_date
