-- Each delivered file once, with its JSON if it is one object on a case path.
SELECT
    *,
    regexp_full_match(file_path, '[^/]+/json/[^/]+/[^/]*\.json') AS on_case_path,
    CASE
        WHEN on_case_path AND json_valid(file_text) AND ltrim(file_text, e' \t\r\n') LIKE '{%'
        THEN file_text
    END AS body
FROM (SELECT DISTINCT * FROM case_files)
