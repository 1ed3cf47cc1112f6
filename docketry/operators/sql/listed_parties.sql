-- Every party of an archived document, with its own and its lawyers' normalised names.
SELECT
    file_path, party.name, party.party_type,
    [c.name FOR c IN party.counsel] AS counsel_names,
    trim(regexp_replace(translate(lower(party.name), '.,', ''), '[ \t\r\n]+', ' ', 'g'), ' ')
        AS litigant,
    [
        trim(regexp_replace(translate(lower(c.name), '.,', ''), '[ \t\r\n]+', ' ', 'g'), ' ')
        FOR c IN party.counsel
    ] AS lawyers
FROM (SELECT file_path, unnest(parties) AS party FROM case_documents)
