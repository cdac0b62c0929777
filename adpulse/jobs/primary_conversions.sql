-- Conversions counting for each campaign's goal; spend outside install bidding.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
latest_day AS (
  SELECT campaign_id, max(day) AS day FROM campaign_snapshots, params WHERE day <= as_of GROUP BY 1
),
latest AS (
  SELECT DISTINCT s.* FROM campaign_snapshots s JOIN latest_day USING (campaign_id, day)
),
asset_rows AS (SELECT DISTINCT * FROM asset_stats),
newest AS (SELECT date, max(loaded_on) AS loaded_on FROM asset_stats GROUP BY 1),
current_assets AS (
  SELECT date, network, ad_group_id, asset_id, field_type, max(campaign_id) AS campaign_id,
         max(loaded_on) AS loaded_on,
         sum(clicks) AS clicks, sum(impressions) AS impressions, sum(cost) AS cost,
         sum(installs) AS installs, sum(inapps) AS inapps,
         sum(view_through_conversions) AS view_through_conversions, sum(conversions_value) AS conversions_value
  FROM asset_rows JOIN newest USING (date, loaded_on) GROUP BY date, network, ad_group_id, asset_id, field_type
)
SELECT a.date, a.network, a.ad_group_id, a.asset_id, a.field_type,
  CASE WHEN l.bidding_strategy = 'OPTIMIZE_INSTALLS_TARGET_INSTALL_COST' THEN a.installs ELSE a.inapps END AS conversions,
  CASE WHEN coalesce(l.bidding_strategy IN ('OPTIMIZE_INSTALLS_TARGET_INSTALL_COST',
                                            'OPTIMIZE_IN_APP_CONVERSIONS_TARGET_INSTALL_COST'), false) THEN 0.0
       ELSE (CASE WHEN a.cost >= 0 THEN (a.cost + 5000) // 10000 ELSE -((-a.cost + 5000) // 10000) END) / 100.0
  END AS cost_non_install_campaigns
FROM current_assets a LEFT JOIN latest l USING (campaign_id)
