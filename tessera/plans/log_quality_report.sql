-- Per log and UTC day: rows, distinct ids, late rows and rows missing fields.
SELECT 'impressions' AS log, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS row_count,
       count(DISTINCT impression_id) AS distinct_ids,
       count(*) FILTER (WHERE logged_at > ts + INTERVAL 2 HOUR) AS late_rows,
       count(*) FILTER (WHERE referrer IS NULL OR ad_id IS NULL) AS null_rows
FROM impressions GROUP BY 2
UNION ALL
SELECT 'clicks' AS log, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS row_count,
       count(DISTINCT click_id) AS distinct_ids,
       count(*) FILTER (WHERE logged_at > ts + INTERVAL 2 HOUR) AS late_rows,
       count(*) FILTER (WHERE impression_id IS NULL) AS null_rows
FROM click_log GROUP BY 2
