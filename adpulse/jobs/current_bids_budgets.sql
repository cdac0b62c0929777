-- Current budget and bids of enabled and of recently active campaigns.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
latest_day AS (
  SELECT campaign_id, max(day) AS day FROM campaign_snapshots, params WHERE day <= as_of GROUP BY 1
),
latest AS (
  SELECT DISTINCT s.* FROM campaign_snapshots s JOIN latest_day USING (campaign_id, day)
),
h AS (SELECT DISTINCT ad_group_id, campaign_id, campaign_status FROM ad_group_mapping),
active AS (
  SELECT DISTINCT h.campaign_id FROM ad_group_stats s JOIN h USING (ad_group_id), params
  WHERE s.date BETWEEN as_of - 28 AND as_of - 1 AND s.impressions > 0 AND h.campaign_id IS NOT NULL
)
SELECT campaign_id, budget_amount, target_cpa, target_roas FROM latest
WHERE campaign_id IN (SELECT campaign_id FROM h WHERE campaign_status = 'ENABLED')
   OR campaign_id IN (SELECT campaign_id FROM active)
