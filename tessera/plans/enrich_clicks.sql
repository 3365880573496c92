-- Every distinct click with its impression's referrer, ad and serving time.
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
SELECT click_id, impression_id, click_ts, referrer, ad_id, impression_ts, matched FROM enriched
