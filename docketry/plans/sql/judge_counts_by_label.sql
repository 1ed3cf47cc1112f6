-- uses: counted_judges
SELECT ucid, label AS judge_label, count(*) AS counts FROM counted_judges GROUP BY ALL
