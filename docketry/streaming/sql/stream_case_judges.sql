-- uses: usual_judge_counts, assigned_judges
SELECT * FROM usual_judge_counts LEFT JOIN assigned_judges USING (ucid)
