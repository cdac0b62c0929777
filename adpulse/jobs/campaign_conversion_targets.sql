-- Target conversion actions of each campaign's latest snapshot.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
latest_day AS (
  SELECT campaign_id, max(day) AS day FROM campaign_snapshots, params WHERE day <= as_of GROUP BY 1
),
latest AS (
  SELECT DISTINCT s.* FROM campaign_snapshots s JOIN latest_day USING (campaign_id, day)
),
t AS (
  SELECT campaign_id,
         string_split(unnest(CASE WHEN len(target_conversions) > 0 THEN target_conversions
                                  ELSE [NULL::VARCHAR] END), '/')[4] AS conversion_id
  FROM latest
)
SELECT DISTINCT t.campaign_id, t.conversion_id, a.conversion_name, a.conversion_category, a.conversion_source
FROM t LEFT JOIN conversion_actions a USING (conversion_id)
