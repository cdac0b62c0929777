-- Each postback row with its decoded event, count and value range.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
latest_day AS (
  SELECT campaign_id, max(day) AS day FROM campaign_snapshots, params WHERE day <= as_of GROUP BY 1
),
latest AS (
  SELECT DISTINCT s.* FROM campaign_snapshots s JOIN latest_day USING (campaign_id, day)
),
pbk AS (SELECT DISTINCT * FROM skan_postbacks),
sch AS (SELECT DISTINCT app_id, skan_conversion_value, skan_mapped_event, skan_event_count, skan_event_value_low,
               skan_event_value_high, skan_event_value_mean FROM skan_schema),
decoded AS (
  SELECT p.date, p.campaign_id, l.app_id, p.skan_conversion_value, p.skan_source_app_id, p.skan_user_type,
    p.skan_ad_event_type, p.skan_ad_network_attribution_credit, p.skan_postbacks, s.skan_mapped_event,
    s.skan_event_count, s.skan_event_value_low, s.skan_event_value_high, s.skan_event_value_mean,
    l.bidding_strategy
  FROM pbk p LEFT JOIN latest l USING (campaign_id)
  LEFT JOIN sch s ON s.app_id = l.app_id AND s.skan_conversion_value = p.skan_conversion_value
)
SELECT * EXCLUDE (bidding_strategy) FROM decoded
