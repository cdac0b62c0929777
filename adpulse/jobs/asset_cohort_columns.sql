-- Value at lag N + 1 after carrying forward, for each cohort day N.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
asset_rows AS (SELECT DISTINCT * FROM asset_stats),
snaps AS (
  SELECT loaded_on AS snapshot_day, date AS day_of_interaction, (loaded_on - date)::INTEGER AS lag,
         ad_group_id, asset_id, field_type, network,
         sum(installs) AS installs, sum(inapps) AS inapps,
         sum(view_through_conversions) AS view_through_conversions, sum(conversions_value) AS conversions_value
  FROM asset_rows GROUP BY loaded_on, date, ad_group_id, asset_id, field_type, network
),
obs AS (
  SELECT s.*, least(90, as_of - day_of_interaction) AS cap FROM snaps s, params
  WHERE snapshot_day <= as_of AND lag >= 1 AND lag <= least(90, as_of - day_of_interaction)
)
SELECT day_of_interaction, ad_group_id, asset_id, field_type, network,
  CASE WHEN max(cap) >= 2 THEN arg_max(installs, lag) FILTER (WHERE lag <= 2) END AS installs_1_day,
  CASE WHEN max(cap) >= 2 THEN arg_max(inapps, lag) FILTER (WHERE lag <= 2) END AS inapps_1_day,
  CASE WHEN max(cap) >= 2 THEN arg_max(conversions_value, lag) FILTER (WHERE lag <= 2) END AS conversions_value_1_day,
  CASE WHEN max(cap) >= 4 THEN arg_max(installs, lag) FILTER (WHERE lag <= 4) END AS installs_3_day,
  CASE WHEN max(cap) >= 4 THEN arg_max(inapps, lag) FILTER (WHERE lag <= 4) END AS inapps_3_day,
  CASE WHEN max(cap) >= 4 THEN arg_max(conversions_value, lag) FILTER (WHERE lag <= 4) END AS conversions_value_3_day,
  CASE WHEN max(cap) >= 6 THEN arg_max(installs, lag) FILTER (WHERE lag <= 6) END AS installs_5_day,
  CASE WHEN max(cap) >= 6 THEN arg_max(inapps, lag) FILTER (WHERE lag <= 6) END AS inapps_5_day,
  CASE WHEN max(cap) >= 6 THEN arg_max(conversions_value, lag) FILTER (WHERE lag <= 6) END AS conversions_value_5_day,
  CASE WHEN max(cap) >= 8 THEN arg_max(installs, lag) FILTER (WHERE lag <= 8) END AS installs_7_day,
  CASE WHEN max(cap) >= 8 THEN arg_max(inapps, lag) FILTER (WHERE lag <= 8) END AS inapps_7_day,
  CASE WHEN max(cap) >= 8 THEN arg_max(conversions_value, lag) FILTER (WHERE lag <= 8) END AS conversions_value_7_day,
  CASE WHEN max(cap) >= 15 THEN arg_max(installs, lag) FILTER (WHERE lag <= 15) END AS installs_14_day,
  CASE WHEN max(cap) >= 15 THEN arg_max(inapps, lag) FILTER (WHERE lag <= 15) END AS inapps_14_day,
  CASE WHEN max(cap) >= 15 THEN arg_max(conversions_value, lag) FILTER (WHERE lag <= 15) END AS conversions_value_14_day,
  CASE WHEN max(cap) >= 31 THEN arg_max(installs, lag) FILTER (WHERE lag <= 31) END AS installs_30_day,
  CASE WHEN max(cap) >= 31 THEN arg_max(inapps, lag) FILTER (WHERE lag <= 31) END AS inapps_30_day,
  CASE WHEN max(cap) >= 31 THEN arg_max(conversions_value, lag) FILTER (WHERE lag <= 31) END AS conversions_value_30_day
FROM obs GROUP BY day_of_interaction, ad_group_id, asset_id, field_type, network
