-- In-apps known at day N as a share of day 30, per network.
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
),
cols AS (
  SELECT network,
    CASE WHEN max(cap) >= 2 THEN arg_max(inapps, lag) FILTER (WHERE lag <= 2) END AS d1,
    CASE WHEN max(cap) >= 4 THEN arg_max(inapps, lag) FILTER (WHERE lag <= 4) END AS d3,
    CASE WHEN max(cap) >= 6 THEN arg_max(inapps, lag) FILTER (WHERE lag <= 6) END AS d5,
    CASE WHEN max(cap) >= 8 THEN arg_max(inapps, lag) FILTER (WHERE lag <= 8) END AS d7,
    CASE WHEN max(cap) >= 15 THEN arg_max(inapps, lag) FILTER (WHERE lag <= 15) END AS d14,
    CASE WHEN max(cap) >= 31 THEN arg_max(inapps, lag) FILTER (WHERE lag <= 31) END AS d30
  FROM obs GROUP BY day_of_interaction, ad_group_id, asset_id, field_type, network
)
SELECT network,
  sum(coalesce(d1, 0)) / nullif(sum(d30), 0) AS share_1, sum(coalesce(d3, 0)) / nullif(sum(d30), 0) AS share_3,
  sum(coalesce(d5, 0)) / nullif(sum(d30), 0) AS share_5, sum(coalesce(d7, 0)) / nullif(sum(d30), 0) AS share_7,
  sum(coalesce(d14, 0)) / nullif(sum(d30), 0) AS share_14
FROM cols WHERE d30 IS NOT NULL GROUP BY 1
