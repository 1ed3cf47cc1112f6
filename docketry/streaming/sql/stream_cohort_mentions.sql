-- uses: identified_mentions, pathways_case_index
SELECT * FROM identified_mentions WHERE ucid IN (SELECT ucid FROM pathways_case_index)
