-- One row per ad, day and asset entry.
WITH ads AS (SELECT DISTINCT * FROM ad_snapshots),
e AS (SELECT day, ad_id, ad_group_id, unnest(assets) AS a FROM ads)
SELECT day, ad_id, ad_group_id, a.asset_id, a.field_type, a.enabled, a.performance_label,
  a.approval_status, a.review_status, coalesce(array_to_string(a.policy_topics, ', '), '') AS policy_topics
FROM e
