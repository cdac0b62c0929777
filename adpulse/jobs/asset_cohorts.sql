-- Dense lag arrays, built by generating every lag and carrying values forward.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
asset_rows AS (SELECT DISTINCT * FROM asset_stats),
snaps AS (
  SELECT loaded_on AS snapshot_day, date AS day_of_interaction, (loaded_on - date)::INTEGER AS lag,
         ad_group_id, asset_id, field_type, network,
         sum(installs) AS installs, sum(inapps) AS inapps,
         sum(view_through_conversions) AS view_through_conversions, sum(conversions_value) AS conversions_value
  FROM asset_rows GROUP BY loaded_on, date, ad_group_id, asset_id, field_type, network
),
keys AS (
  SELECT k.*, least(90, p.as_of - k.day_of_interaction) AS cap
  FROM (SELECT DISTINCT day_of_interaction, ad_group_id, asset_id, field_type, network
        FROM snaps, params WHERE snapshot_day <= as_of) k, params p
),
dense AS (
  SELECT k.*, l::INTEGER AS lag FROM keys k, range(1, k.cap + 1) r(l)
),
filled AS (
  SELECT d.day_of_interaction, d.ad_group_id, d.asset_id, d.field_type, d.network, d.lag,
    last_value(s.installs IGNORE NULLS) OVER w AS installs,
    last_value(s.inapps IGNORE NULLS) OVER w AS inapps,
    last_value(s.view_through_conversions IGNORE NULLS) OVER w AS view_through_conversions,
    last_value(s.conversions_value IGNORE NULLS) OVER w AS conversions_value
  FROM dense d LEFT JOIN snaps s USING (day_of_interaction, ad_group_id, asset_id, field_type, network, lag)
  WINDOW w AS (PARTITION BY d.day_of_interaction, d.ad_group_id, d.asset_id, d.field_type, d.network
               ORDER BY d.lag ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT day_of_interaction, ad_group_id, asset_id, field_type, network,
  list(lag ORDER BY lag) AS lags, list(installs ORDER BY lag) AS installs, list(inapps ORDER BY lag) AS inapps,
  list(view_through_conversions ORDER BY lag) AS view_through_conversions,
  list(conversions_value ORDER BY lag) AS conversions_value
FROM filled
WHERE installs IS NOT NULL AND inapps IS NOT NULL AND view_through_conversions IS NOT NULL
  AND conversions_value IS NOT NULL
GROUP BY ALL
