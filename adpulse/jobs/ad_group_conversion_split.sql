-- Conversions per day, ad group, network and action over the window.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
lag_rows AS (
  SELECT DISTINCT c.* FROM conversion_lag_stats c, params WHERE c.date BETWEEN as_of - 90 AND as_of - 1
)
SELECT date, ad_group_id, network, conversion_id,
  max(conversion_name) AS conversion_name, max(conversion_category) AS conversion_category,
  sum(conversions) AS conversions, sum(all_conversions) AS all_conversions,
  sum(conversions_value) AS conversions_value, sum(all_conversions_value) AS all_conversions_value
FROM lag_rows GROUP BY ALL
