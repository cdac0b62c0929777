-- Totals the traffic stream converges to: all days, conversions NULL without conversion rows.
WITH t AS (SELECT DISTINCT * FROM ad_group_stats),
c AS (SELECT DISTINCT * FROM conversion_lag_stats),
ts AS (SELECT date, ad_group_id, network, sum(clicks) AS clicks, sum(impressions) AS impressions, sum(cost) AS cost
       FROM t GROUP BY 1, 2, 3),
cs AS (SELECT date, ad_group_id, network, sum(conversions) AS conversions,
         sum(CASE WHEN conversion_category = 'DOWNLOAD' THEN conversions ELSE 0 END) AS installs,
         sum(CASE WHEN conversion_category <> 'DOWNLOAD' THEN conversions ELSE 0 END) AS inapps
       FROM c GROUP BY 1, 2, 3)
SELECT ts.date, ts.ad_group_id, ts.network, ts.clicks, ts.impressions, ts.cost, cs.conversions, cs.installs, cs.inapps
FROM ts LEFT JOIN cs ON cs.date = ts.date AND cs.ad_group_id = ts.ad_group_id AND cs.network IS NOT DISTINCT FROM ts.network
