-- uses: all_index_rows
WITH kept AS (
    SELECT *
    FROM all_index_rows
    WHERE ucid IS NOT NULL AND download_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ucid, download_timestamp ORDER BY is_crawled DESC, file_path DESC
    ) = 1
), islands AS (
    SELECT *, row_number() OVER of_case - row_number() OVER of_status AS island
    FROM kept
    WINDOW of_case AS (PARTITION BY ucid ORDER BY download_timestamp), of_status AS (
        PARTITION BY ucid, is_closed, terminating_date, nature_suit_code ORDER BY download_timestamp
    )
)
SELECT
    ucid,
    row_number() OVER in_order AS period_no,
    is_closed, terminating_date, nature_suit_code,
    min(download_timestamp) AS valid_from,
    lead(min(download_timestamp)) OVER in_order AS valid_to,
    count(*) AS versions
FROM islands
GROUP BY ucid, is_closed, terminating_date, nature_suit_code, island
WINDOW in_order AS (PARTITION BY ucid ORDER BY min(download_timestamp))
