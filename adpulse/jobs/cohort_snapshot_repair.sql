-- Interior gap days of the last five snapshot days, copied from the nearest earlier day.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
asset_rows AS (SELECT DISTINCT * FROM asset_stats),
snaps AS (
  SELECT loaded_on AS snapshot_day, date AS day_of_interaction, (loaded_on - date)::INTEGER AS lag,
         ad_group_id, asset_id, field_type, network,
         sum(installs) AS installs, sum(inapps) AS inapps,
         sum(view_through_conversions) AS view_through_conversions, sum(conversions_value) AS conversions_value
  FROM asset_rows GROUP BY loaded_on, date, ad_group_id, asset_id, field_type, network
),
present AS (
  SELECT DISTINCT snapshot_day FROM snaps, params WHERE snapshot_day BETWEEN as_of - 5 AND as_of - 1
),
spans AS (
  SELECT snapshot_day AS source_day, lead(snapshot_day) OVER (ORDER BY snapshot_day) AS next_day FROM present
),
gaps AS (
  SELECT source_day, (source_day + g::INTEGER)::DATE AS gap_day
  FROM spans, range(1, (next_day - source_day)) r(g) WHERE next_day - source_day > 1
)
SELECT g.gap_day AS snapshot_day, s.day_of_interaction, (s.lag + (g.gap_day - g.source_day))::INTEGER AS lag,
  s.ad_group_id, s.asset_id, s.field_type, s.network, s.installs, s.inapps, s.view_through_conversions,
  s.conversions_value
FROM snaps s JOIN gaps g ON s.snapshot_day = g.source_day
