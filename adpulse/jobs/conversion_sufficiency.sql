-- More than ten primary conversions a day per campaign, for ad groups with spend.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
latest_day AS (
  SELECT campaign_id, max(day) AS day FROM campaign_snapshots, params WHERE day <= as_of GROUP BY 1
),
latest AS (
  SELECT DISTINCT s.* FROM campaign_snapshots s JOIN latest_day USING (campaign_id, day)
),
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
),
h AS (SELECT DISTINCT ad_group_id, campaign_id FROM ad_group_mapping),
sp AS (SELECT t.*, h.campaign_id FROM trail t LEFT JOIN h USING (ad_group_id) WHERE cost_last_7_days > 0),
pc AS (SELECT campaign_id, sum(installs_last_7_days) AS i, sum(inapps_last_7_days) AS a FROM sp GROUP BY 1)
SELECT sp.ad_group_id, sp.campaign_id,
  coalesce(CASE WHEN l.bidding_strategy = 'OPTIMIZE_INSTALLS_TARGET_INSTALL_COST' THEN pc.i / 7 > 10
       WHEN l.bidding_strategy IN ('OPTIMIZE_IN_APP_CONVERSIONS_TARGET_CONVERSION_COST',
                                   'OPTIMIZE_RETURN_ON_ADVERTISING_SPEND') THEN pc.a / 7 > 10
       ELSE false END, false) AS enough_conversions
FROM sp LEFT JOIN pc ON pc.campaign_id IS NOT DISTINCT FROM sp.campaign_id
LEFT JOIN latest l ON l.campaign_id = sp.campaign_id
