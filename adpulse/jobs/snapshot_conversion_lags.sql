-- Cumulative conversions of each interaction day per load.
WITH asset_rows AS (SELECT DISTINCT * FROM asset_stats),
snaps AS (
  SELECT loaded_on AS snapshot_day, date AS day_of_interaction, (loaded_on - date)::INTEGER AS lag,
         ad_group_id, asset_id, field_type, network,
         sum(installs) AS installs, sum(inapps) AS inapps,
         sum(view_through_conversions) AS view_through_conversions, sum(conversions_value) AS conversions_value
  FROM asset_rows GROUP BY loaded_on, date, ad_group_id, asset_id, field_type, network
)
SELECT * FROM snaps
