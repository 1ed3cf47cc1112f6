-- The four usual counts of every case with a counted judge.
-- uses: counted_judges
SELECT
    ucid,
    count(*) FILTER (label = 'Bankruptcy Judge') AS judge_count_bankruptcy_judge,
    count(*) FILTER (label = 'District Judge') AS judge_count_district_judge,
    count(*) FILTER (label = 'Magistrate Judge') AS judge_count_magistrate_judge,
    count(*) FILTER (label = 'Nondescript Judge') AS judge_count_nondescript_judge
FROM counted_judges
GROUP BY ucid
