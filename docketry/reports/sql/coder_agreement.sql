WITH readings AS (
    SELECT DISTINCT *
    FROM settlement_codings
    WHERE ucid IS NOT NULL AND coder IS NOT NULL AND settled IS NOT NULL
), compared AS (
    SELECT own.coder, count(*) AS comparisons, avg((own.settled = other.settled)::INT) AS agreement
    FROM readings own
    JOIN readings other ON other.ucid = own.ucid AND other.coder != own.coder
    GROUP BY own.coder
)
SELECT
    coder,
    count(*) AS readings,
    avg(settled::INT) AS settled_share,
    coalesce(any_value(comparisons), 0) AS comparisons,
    any_value(agreement) AS agreement
FROM readings
LEFT JOIN compared USING (coder)
GROUP BY coder
