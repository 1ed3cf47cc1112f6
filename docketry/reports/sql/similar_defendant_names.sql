-- DuckDB measures distance in bytes, so each pair is first rewritten with one byte per letter.
-- uses: listed_parties
WITH names AS (
    SELECT
        litigant AS name,
        length(litigant) AS size,
        strlen(litigant) - length(litigant) AS extra_bytes,
        count(*) AS appearances
    FROM listed_parties
    WHERE party_type = 'defendant'
    GROUP BY litigant
), candidates AS MATERIALIZED (
    SELECT a, b, list_distinct(string_split(a.name || b.name, '')) AS letters
    FROM names a
    JOIN (SELECT *, unnest(range(size - 2, size + 3)) AS near_size FROM names) b
        ON a.size = b.near_size AND a.name < b.name
    WHERE levenshtein(a.name, b.name) <= 2 + a.extra_bytes + b.extra_bytes
)
SELECT
    a.name AS name_a,
    b.name AS name_b,
    levenshtein(
        array_to_string([chr(list_position(letters, c)) FOR c IN string_split(a.name, '')], ''),
        array_to_string([chr(list_position(letters, c)) FOR c IN string_split(b.name, '')], '')
    ) AS distance,
    a.appearances AS appearances_a,
    b.appearances AS appearances_b
FROM candidates
WHERE distance <= 2 AND distance * 10 <= greatest(a.size, b.size)
