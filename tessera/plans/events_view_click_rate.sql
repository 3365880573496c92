-- Click-through rate from the event log: a click belongs to the user's latest earlier view.
WITH ev AS (
  SELECT * FROM events WHERE event_type IN ('view', 'click')
),
assigned AS (
  SELECT event_type,
         last_value(CASE WHEN event_type = 'view' THEN event_id END IGNORE NULLS) OVER (
           PARTITION BY user_id ORDER BY ts ASC NULLS FIRST, event_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS view_id
  FROM ev
),
clicked AS (
  SELECT DISTINCT view_id FROM assigned WHERE event_type = 'click' AND view_id IS NOT NULL
),
imp AS (
  SELECT event_id,
         CASE WHEN user_id IS NOT NULL THEN 'site-' || (user_id % 5)::VARCHAR END AS referrer,
         CAST(right(nullif(regexp_extract(props, '([0-9]+)', 1), ''), 1) AS BIGINT) AS ad_id
  FROM events WHERE event_type = 'view'
)
SELECT referrer, ad_id, count(*) AS impressions, count(c.view_id) AS clicks,
       count(c.view_id)::DOUBLE / count(*) AS rate
FROM imp LEFT JOIN clicked c ON imp.event_id = c.view_id
GROUP BY 1, 2
