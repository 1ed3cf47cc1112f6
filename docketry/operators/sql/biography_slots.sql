-- Slots 1 to 5 of every biography, used or not.
SELECT
    nid AS fjc_nid,
    unnest([court_type_1, court_type_2, court_type_3, court_type_4, court_type_5])
        AS fjc_court_type,
    unnest([court_name_1, court_name_2, court_name_3, court_name_4, court_name_5])
        AS fjc_court_name,
    unnest([
        party_of_appointing_president_1, party_of_appointing_president_2,
        party_of_appointing_president_3, party_of_appointing_president_4,
        party_of_appointing_president_5
    ]) AS fjc_party_of_appointing_pres,
    unnest([
        commission_date_1, commission_date_2, commission_date_3,
        commission_date_4, commission_date_5
    ]) AS fjc_commission_date,
    unnest(range(1, 6)) AS fjc_position_used,
    first_name AS fjc_first_name,
    middle_name AS fjc_middle_name,
    last_name AS fjc_last_name,
    suffix AS fjc_suffix,
    birth_year AS fjc_birth_year,
    gender AS fjc_gender,
    race_or_ethnicity AS fjc_race_or_ethnicity
FROM judge_bios
