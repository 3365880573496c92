-- On-time clicks joined to their on-time impression within the attribution window.
WITH imps AS (
  SELECT DISTINCT ON (impression_id) impression_id, ts, referrer, ad_id FROM impressions
  WHERE logged_at <= ts + INTERVAL 2 HOUR
),
clk AS (
  SELECT DISTINCT ON (click_id) click_id, impression_id, ts FROM click_log
  WHERE logged_at <= ts + INTERVAL 2 HOUR AND impression_id IS NOT NULL
),
attributed AS (
  SELECT c.click_id, i.impression_id, i.referrer, i.ad_id, i.ts AS impression_ts, c.ts AS click_ts
  FROM imps i JOIN clk c ON c.impression_id = i.impression_id
   AND c.ts >= i.ts - INTERVAL 1 MINUTE AND c.ts <= i.ts + INTERVAL 1 HOUR
),
labelled AS (
  SELECT i.*, i.impression_id IN (SELECT impression_id FROM attributed) AS clicked FROM imps i
)
SELECT click_id, impression_id, referrer, ad_id, impression_ts, click_ts,
       (epoch_us(click_ts) - epoch_us(impression_ts)) / 1e6 AS delay_s
FROM attributed
