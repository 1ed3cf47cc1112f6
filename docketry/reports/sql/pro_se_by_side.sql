-- uses: current_cases, listed_parties
SELECT
    nature_suit_code, party_type,
    count(*) FILTER (is_pro_se) AS pro_se_parties,
    count(*) FILTER (NOT has_counsel) AS no_counsel_parties,
    count(*) FILTER (has_counsel AND NOT is_pro_se) AS represented_parties,
    count(DISTINCT ucid) AS cases,
    count(DISTINCT ucid) FILTER (is_pro_se) AS pro_se_cases,
    pro_se_cases / cases AS pro_se_rate
FROM current_cases
JOIN (
    SELECT
        file_path, party_type,
        coalesce(list_contains([lower(c) FOR c IN counsel_names], lower(name)), false) AS is_pro_se,
        coalesce(len(counsel_names), 0) > 0 AS has_counsel
    FROM listed_parties
) USING (file_path)
WHERE in_pathways AND party_type IN ('plaintiff', 'defendant')
GROUP BY nature_suit_code, party_type
