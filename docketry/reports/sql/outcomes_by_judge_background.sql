-- uses: cohort_analysis_table
SELECT
    ['both', 'party', 'gender', 'total'][1 + grouping(fjc_party_of_appointing_pres, fjc_gender)]
        AS level,
    fjc_party_of_appointing_pres, fjc_gender,
    count(*) AS cases,
    count(DISTINCT fjc_nid) AS judges,
    avg(has_pro_se_party::INT) AS pro_se_rate,
    avg(num_entries) AS mean_entries,
    avg(duration_days) AS mean_days,
    stddev_samp(duration_days) AS stddev_days
FROM cohort_analysis_table
WHERE fjc_position_used IS NOT NULL
GROUP BY CUBE (fjc_party_of_appointing_pres, fjc_gender)
HAVING count(*) > 0
