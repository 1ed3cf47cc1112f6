-- uses: all_index_rows
SELECT * EXCLUDE (is_crawled, in_pathways, in_settlement) FROM all_index_rows WHERE NOT is_crawled
