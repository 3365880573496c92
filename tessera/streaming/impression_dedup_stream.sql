-- Every distinct impression once, fields as stored.
SELECT DISTINCT ON (impression_id) impression_id, ts, logged_at, referrer, ad_id FROM impressions
