-- Days of the last 28 without any campaign snapshot.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
cal AS (SELECT (as_of - d::INTEGER)::DATE AS day FROM params, range(1, 29) r(d))
SELECT day FROM cal WHERE day NOT IN (SELECT day FROM campaign_snapshots WHERE day IS NOT NULL)
