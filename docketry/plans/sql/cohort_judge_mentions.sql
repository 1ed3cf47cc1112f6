-- uses: identified_mentions, settlement_case_index
SELECT * FROM identified_mentions WHERE ucid IN (SELECT ucid FROM settlement_case_index)
