-- The example alias: all-conversions and value of two named actions.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
lag_rows AS (
  SELECT DISTINCT c.* FROM conversion_lag_stats c, params WHERE c.date BETWEEN as_of - 90 AND as_of - 1
)
SELECT date, ad_group_id, network,
  sum(CASE WHEN conversion_name IN ('vault_purchase', 'Galaxy Purchase') THEN all_conversions ELSE 0 END) AS conversions_purchases,
  sum(CASE WHEN conversion_name IN ('vault_purchase', 'Galaxy Purchase') THEN all_conversions_value ELSE 0 END) AS conversions_value_purchases
FROM lag_rows GROUP BY ALL
