-- Each day once, from its latest load, summed per asset placement.
WITH asset_rows AS (SELECT DISTINCT * FROM asset_stats),
newest AS (SELECT date, max(loaded_on) AS loaded_on FROM asset_stats GROUP BY 1),
current_assets AS (
  SELECT date, network, ad_group_id, asset_id, field_type, max(campaign_id) AS campaign_id,
         max(loaded_on) AS loaded_on,
         sum(clicks) AS clicks, sum(impressions) AS impressions, sum(cost) AS cost,
         sum(installs) AS installs, sum(inapps) AS inapps,
         sum(view_through_conversions) AS view_through_conversions, sum(conversions_value) AS conversions_value
  FROM asset_rows JOIN newest USING (date, loaded_on) GROUP BY date, network, ad_group_id, asset_id, field_type
)
SELECT * FROM current_assets
