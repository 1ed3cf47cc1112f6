-- uses: current_cases
SELECT
    nature_suit_code, has_pro_se_party,
    count(*) AS cases,
    count(duration_days) AS timed_cases,
    avg(duration_days) AS mean_days,
    quantile_cont(duration_days, 0.25) AS p25_days,
    quantile_cont(duration_days, 0.5) AS median_days,
    quantile_cont(duration_days, 0.9) AS p90_days
FROM current_cases
WHERE in_settlement
GROUP BY ALL
