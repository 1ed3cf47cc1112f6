WITH data_lines AS (
    SELECT line_no, [trim(field, e' \t\r\n') FOR field IN string_split(line_text, ',')] AS fields
    FROM caseload_lines
    ORDER BY line_no OFFSET 5
), caseloads AS (
    SELECT
        fields[1] AS abbreviation,
        [try_cast(regexp_extract(field, '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT) FOR field IN fields]
            AS counts
    FROM data_lines
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY line_no) = 1
)
SELECT
    abbreviation AS court, name AS court_name, circuit, cardinal AS district,
    counts[2] AS pending_cases_civil, counts[3] AS pending_cases_criminal
FROM courts
LEFT JOIN caseloads USING (abbreviation)
