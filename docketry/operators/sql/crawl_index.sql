-- The index rows of the crawl's sound files.
-- uses: all_index_rows
SELECT * EXCLUDE (is_crawled, in_pathways, in_settlement) FROM all_index_rows WHERE is_crawled
