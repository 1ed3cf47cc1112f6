-- uses: current_cases, assigned_judges, usual_judge_counts
SELECT
    court,
    CASE
        WHEN judge_label = 'Magistrate Judge' THEN 'assigned'
        WHEN judge_count_magistrate_judge > 0 THEN 'assisting'
        WHEN judge_count_magistrate_judge = 0 THEN 'none'
        ELSE 'unknown'
    END AS involvement,
    count(*) AS cases,
    count(*) / sum(count(*)) OVER (PARTITION BY court) AS share,
    avg(duration_days) AS mean_days
FROM current_cases
LEFT JOIN assigned_judges USING (ucid)
LEFT JOIN usual_judge_counts USING (ucid)
WHERE in_pathways
GROUP BY court, involvement
