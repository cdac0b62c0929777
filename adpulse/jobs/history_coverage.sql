-- First and last day of each landed asset load.
SELECT 'asset_stats' AS report, loaded_on, min(date) AS first_day, max(date) AS last_day,
  count(DISTINCT date) AS n_days
FROM asset_stats GROUP BY loaded_on
