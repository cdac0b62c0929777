-- Each account's share of disapproved ads and asset entries per day.
WITH ads AS (SELECT DISTINCT * FROM ad_snapshots),
e AS (SELECT day, ad_group_id, unnest(assets) AS a FROM ads),
rows AS (
  SELECT DISTINCT day, ad_group_id, -1 AS asset_id, 'Ad' AS level, approval_status, review_status,
    coalesce(array_to_string(policy_topics, ', '), '') AS topics FROM ads
  UNION
  SELECT DISTINCT day, ad_group_id, a.asset_id, coalesce(a.field_type, 'Unknown'), a.approval_status, a.review_status,
    coalesce(array_to_string(a.policy_topics, ', '), '') FROM e
),
h AS (SELECT DISTINCT ad_group_id, account_id FROM ad_group_mapping),
d AS (
  SELECT r.day, h.account_id, count(*) AS disapprovals,
    count(*) FILTER (WHERE r.asset_id = -1) AS disapproved_ads,
    count(*) FILTER (WHERE r.asset_id <> -1) AS disapproved_assets
  FROM rows r LEFT JOIN h USING (ad_group_id) WHERE r.approval_status = 'DISAPPROVED' GROUP BY 1, 2
)
SELECT day, account_id, disapprovals, disapproved_ads, disapproved_assets,
  disapprovals / sum(disapprovals) OVER (PARTITION BY day) AS share
FROM d
