-- Every readable date text of the inputs, with the time that it names.
-- uses: all_documents
WITH texts AS (
    SELECT unnest([filing_date, terminating_date, download_timestamp]) AS date_text
    FROM all_documents
    UNION
    SELECT unnest(entry_dates) FROM all_documents
    UNION
    SELECT unnest([
        commission_date_1, commission_date_2, commission_date_3,
        commission_date_4, commission_date_5
    ])
    FROM judge_bios
), trimmed AS (
    SELECT date_text, trim(date_text, e' \t\r\n') AS t FROM texts
), parsed AS (
    SELECT date_text, CASE
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d') THEN try_strptime(t, '%Y-%m-%d')
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_strptime(replace(t[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S')
                + to_microseconds(rpad(regexp_extract(t, '\.(\d+)', 1), 6, '0')::BIGINT)
        WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}')
            THEN coalesce(try_strptime(t, '%m/%d/%Y'), try_strptime(t, '%d/%m/%Y'))
        WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d')
            THEN try_strptime(t, '%m/%d/%Y %H:%M:%S')
        WHEN regexp_full_match(t, '\d\d?/\d\d?/\d\d') THEN try_strptime(t, '%m/%d/%y')
        WHEN regexp_full_match(t, '[A-Za-z]+ \d\d?, \d{4}')
            THEN coalesce(try_strptime(t, '%B %d, %Y'), try_strptime(t, '%b %d, %Y'))
    END AS moment
    FROM trimmed
)
SELECT date_text, moment, moment::DATE AS day FROM parsed WHERE year(moment) > 0
