-- Budget relative to target CPA for install and action bidding.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
latest_day AS (
  SELECT campaign_id, max(day) AS day FROM campaign_snapshots, params WHERE day <= as_of GROUP BY 1
),
latest AS (
  SELECT DISTINCT s.* FROM campaign_snapshots s JOIN latest_day USING (campaign_id, day)
),
r AS (SELECT *, budget_amount::DOUBLE / nullif(target_cpa, 0) AS ratio FROM latest)
SELECT campaign_id, budget_amount, target_cpa,
  CASE WHEN bidding_strategy = 'OPTIMIZE_INSTALLS_TARGET_INSTALL_COST' AND ratio IS NOT NULL
         THEN CASE WHEN ratio >= 50 THEN 'OK' ELSE '50x needed' END
       WHEN bidding_strategy = 'OPTIMIZE_IN_APP_CONVERSIONS_TARGET_CONVERSION_COST' AND ratio IS NOT NULL
         THEN CASE WHEN ratio >= 10 THEN 'OK' ELSE '10x needed' END
       ELSE 'Not Applicable' END AS enough_budget
FROM r
