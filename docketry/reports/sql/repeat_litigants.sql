-- uses: current_cases, listed_parties
SELECT
    litigant,
    count(DISTINCT ucid) AS cases,
    count(DISTINCT ucid) FILTER (party_type = 'plaintiff') AS plaintiff_cases,
    count(DISTINCT ucid) FILTER (party_type = 'defendant') AS defendant_cases,
    count(DISTINCT court) AS num_courts,
    min(filing_date) AS first_filed,
    max(filing_date) AS last_filed
FROM current_cases
JOIN listed_parties USING (file_path)
WHERE litigant != ''
GROUP BY litigant
HAVING cases >= 3
