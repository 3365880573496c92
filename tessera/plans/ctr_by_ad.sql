-- Click-through rate per ad over all referrers.
WITH imps AS (
  SELECT DISTINCT ON (impression_id) impression_id, ts, referrer, ad_id FROM impressions
),
clk AS (
  SELECT impression_id, count(*) AS clicks
  FROM (SELECT DISTINCT ON (click_id) click_id, impression_id FROM click_log)
  WHERE impression_id IS NOT NULL GROUP BY impression_id
),
labelled AS (
  SELECT i.impression_id, i.ts, i.referrer, i.ad_id, coalesce(c.clicks, 0) AS clicks,
         CASE WHEN coalesce(c.clicks, 0) > 0 THEN 1 ELSE 0 END AS clicked
  FROM imps i LEFT JOIN clk c ON i.impression_id = c.impression_id
)
SELECT ad_id, count(*) AS impressions, sum(clicked)::BIGINT AS clicks,
       sum(clicked)::DOUBLE / count(*) AS rate, count(DISTINCT referrer) AS referrers
FROM labelled GROUP BY ad_id
