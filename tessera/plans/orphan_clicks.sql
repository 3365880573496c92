-- Per UTC day of the click: distinct clicks, orphans and NULL impression ids.
WITH imps AS (
  SELECT DISTINCT ON (impression_id) impression_id, ts, referrer, ad_id FROM impressions
),
clk AS (
  SELECT DISTINCT ON (click_id) click_id, impression_id, ts FROM click_log
),
enriched AS (
  SELECT c.click_id, c.impression_id, c.ts AS click_ts, i.referrer, i.ad_id, i.ts AS impression_ts,
         i.impression_id IS NOT NULL AS matched
  FROM clk c LEFT JOIN imps i ON c.impression_id = i.impression_id
)
SELECT (click_ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS clicks,
       count(*) FILTER (WHERE NOT matched) AS orphans,
       count(*) FILTER (WHERE impression_id IS NULL) AS null_ids,
       (count(*) FILTER (WHERE NOT matched))::DOUBLE / count(*) AS share
FROM enriched GROUP BY 1
