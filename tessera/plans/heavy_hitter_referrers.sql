-- Referrers holding at least one percent of all distinct impressions.
WITH imps AS (
  SELECT DISTINCT ON (impression_id) impression_id, referrer FROM impressions
),
total AS (SELECT count(*) AS n FROM imps)
SELECT referrer, count(*) AS impressions, count(*)::DOUBLE / (SELECT n FROM total) AS share
FROM imps WHERE referrer IS NOT NULL AND referrer <> ''
GROUP BY referrer HAVING count(*) >= 0.01 * (SELECT n FROM total)
