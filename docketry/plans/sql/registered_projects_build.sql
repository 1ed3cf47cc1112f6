-- uses: cohort_judge_tables
SELECT * EXCLUDE (kind) FROM cohort_judge_tables WHERE kind = 'defined'
