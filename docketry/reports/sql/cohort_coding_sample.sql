-- uses: current_cases
SELECT
    court,
    row_number() OVER (PARTITION BY court ORDER BY sha256('0:' || ucid)) AS draw_no,
    ucid,
    count(*) OVER (PARTITION BY court) AS stratum_size,
    stratum_size / least(stratum_size, 20) AS weight
FROM current_cases
ANTI JOIN (SELECT ucid FROM settlement_codings WHERE settled IS NOT NULL) USING (ucid)
WHERE in_settlement
QUALIFY draw_no <= 20
