-- uses: current_cases
WITH cases AS (
    SELECT
        court,
        date_trunc('month', filing_date)::DATE AS opened,
        date_trunc('month', terminating_date)::DATE AS closed
    FROM current_cases
    WHERE filing_date IS NOT NULL AND (NOT is_closed OR duration_days IS NOT NULL)
), months AS (
    SELECT
        court,
        unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month_start
    FROM (
        SELECT court, min(opened) AS first_month, max(coalesce(closed, opened)) AS last_month
        FROM cases
        GROUP BY court
    )
)
SELECT
    court, month_start,
    count(*) FILTER (opened = month_start) AS filed,
    count(*) FILTER (closed = month_start) AS ended,
    count(*) FILTER (opened <= month_start AND coalesce(closed > month_start, true)) AS pending
FROM months
JOIN cases USING (court)
GROUP BY ALL
