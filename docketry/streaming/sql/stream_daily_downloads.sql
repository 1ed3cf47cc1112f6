-- uses: crawl_index, checked_files
SELECT
    court, download_timestamp::DATE AS download_day,
    count(*) AS files,
    sum(num_entries)::BIGINT AS entries,
    count(*) FILTER (received_at > download_timestamp + INTERVAL 24 HOURS) AS late_files,
    max(received_at) AS last_received
FROM crawl_index
JOIN checked_files USING (file_path)
WHERE download_timestamp IS NOT NULL
GROUP BY ALL
