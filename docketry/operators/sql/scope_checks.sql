-- Every archived document against each setting of every user-defined scope.
-- uses: global_index_build
SELECT
    cohort_name, file_path, ucid, court, filing_date, last_entry_date, nature_suit_code, is_closed,
    [
        coalesce(s.case_type, '') = '' OR coalesce(i.case_type = s.case_type, false),
        min_date IS NULL OR coalesce(filing_date >= min_date, false),
        max_date IS NULL OR coalesce(filing_date <= max_date, false),
        is_closed OR NOT coalesce(closed_only, false),
        NOT coalesce(list_contains(exclude_courts, court), false),
        NOT coalesce(list_contains(exclude_nos_codes, nature_suit_code), false)
    ] AS passed
FROM cohort_scopes s, global_index_build i
