-- Current budget and bids of each campaign stamped with the run day.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
latest_day AS (
  SELECT campaign_id, max(day) AS day FROM campaign_snapshots, params WHERE day <= as_of GROUP BY 1
),
latest AS (
  SELECT DISTINCT s.* FROM campaign_snapshots s JOIN latest_day USING (campaign_id, day)
)
SELECT as_of AS day, campaign_id, budget_amount, target_cpa, target_roas FROM latest, params
