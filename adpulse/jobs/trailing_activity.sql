-- Cost, active days and conversions of each ad group over the last week.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
t7 AS (SELECT DISTINCT a.* FROM ad_group_stats a, params WHERE date BETWEEN as_of - 7 AND as_of),
c7 AS (SELECT DISTINCT c.* FROM conversion_lag_stats c, params WHERE date BETWEEN as_of - 7 AND as_of),
tt AS (SELECT ad_group_id, sum(cost) AS cost_last_7_days, count(DISTINCT date) AS active_days FROM t7 GROUP BY 1),
cc AS (SELECT ad_group_id,
         sum(CASE WHEN conversion_category = 'DOWNLOAD' THEN conversions ELSE 0 END) AS i,
         sum(CASE WHEN conversion_category <> 'DOWNLOAD' THEN conversions ELSE 0 END) AS a,
         sum(conversions) AS c FROM c7 GROUP BY 1),
trail AS (
  SELECT tt.ad_group_id, tt.cost_last_7_days, tt.active_days,
    coalesce(cc.i, 0) AS installs_last_7_days, coalesce(cc.a, 0) AS inapps_last_7_days,
    coalesce(cc.c, 0) AS conversions_last_7_days
  FROM tt LEFT JOIN cc USING (ad_group_id)
)
SELECT * FROM trail
