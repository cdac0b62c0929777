-- Campaigns with impressions in the 28 days before the run.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
h AS (SELECT DISTINCT ad_group_id, campaign_id, campaign_status FROM ad_group_mapping),
active AS (
  SELECT DISTINCT h.campaign_id FROM ad_group_stats s JOIN h USING (ad_group_id), params
  WHERE s.date BETWEEN as_of - 28 AND as_of - 1 AND s.impressions > 0 AND h.campaign_id IS NOT NULL
)
SELECT campaign_id FROM active
