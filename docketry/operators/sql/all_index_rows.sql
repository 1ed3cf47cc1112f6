-- The index row of every archived document and sound crawl file, and the presets that it passes.
-- uses: all_documents, readable_dates, court_dimension_build
WITH features AS (
    SELECT
        is_crawled, file_path, ucid, d.court, case_type, case_name, nature_suit,
        filed.day AS filing_date,
        ended.day AS terminating_date,
        downloaded.moment AS download_timestamp,
        opening.day AS first_entry_date,
        closing.day AS last_entry_date,
        coalesce(len(entry_dates), 0) AS num_entries,
        coalesce(len([
            p FOR p IN parties IF list_contains([lower(c.name) FOR c IN p.counsel], lower(p.name))
        ]), 0) > 0 AS has_pro_se_party,
        coalesce(len([p FOR p IN parties IF p.party_type = 'defendant']), 0) AS num_defendants,
        coalesce(len([p FOR p IN parties IF p.party_type = 'plaintiff']), 0) AS num_plaintiffs,
        coalesce(len(parties), 0) AS num_parties,
        try_cast(regexp_extract(nature_suit, '^[ \t\r\n]*([+-]?\d+)([ \t\r\n]|$)', 1) AS BIGINT)
            AS nature_suit_code,
        ended.day IS NOT NULL OR coalesce(is_flagged, false) AS is_closed,
        courts.* EXCLUDE (court)
    FROM all_documents d
    LEFT JOIN readable_dates filed ON filed.date_text = d.filing_date
    LEFT JOIN readable_dates ended ON ended.date_text = d.terminating_date
    LEFT JOIN readable_dates downloaded ON downloaded.date_text = d.download_timestamp
    LEFT JOIN readable_dates opening ON opening.date_text = entry_dates[1]
    LEFT JOIN readable_dates closing ON closing.date_text = entry_dates[-1]
    LEFT JOIN court_dimension_build courts ON courts.court = d.court
)
SELECT
    *,
    coalesce(
        case_type = 'cv' AND year(filing_date) IN (2016, 2017) AND coalesce(nature_suit_code, 0)
            NOT IN (422, 423, 462, 463, 465, 510, 530, 535, 540, 560, 861, 862, 863, 864, 865),
        false
    ) AS in_pathways,
    in_pathways AND is_closed AND nature_suit_code IS DISTINCT FROM 220 AS in_settlement
FROM features
