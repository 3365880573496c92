-- Daily click-through rates per referrer and ad after all input has been merged.
WITH imps AS (
  SELECT DISTINCT ON (impression_id) impression_id, ts, referrer, ad_id FROM impressions
),
clk AS (
  SELECT DISTINCT impression_id FROM click_log WHERE impression_id IS NOT NULL
)
SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, referrer, ad_id, count(*) AS impressions,
       count(c.impression_id) AS clicks, count(c.impression_id)::DOUBLE / count(*) AS rate
FROM imps LEFT JOIN clk c ON imps.impression_id = c.impression_id
GROUP BY 1, 2, 3
