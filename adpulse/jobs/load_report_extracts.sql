-- Rows in report scope per extract and date, as delivered and without repeats.
WITH win AS (SELECT max(date) - 89 AS w_start, max(date) AS w_end FROM ad_group_stats),
latest_day AS (SELECT campaign_id, max(day) AS day FROM campaign_snapshots GROUP BY 1),
ios AS (
  SELECT DISTINCT campaign_id FROM campaign_snapshots JOIN latest_day USING (campaign_id, day)
  WHERE app_store = 'APPLE_APP_STORE'
),
postbacks AS (SELECT * FROM skan_postbacks WHERE campaign_id IN (SELECT campaign_id FROM ios)),
manifest AS (
  SELECT 'ad_group_stats' AS extract, date, count(*) AS rows_read, count(DISTINCT t) AS rows_stored FROM ad_group_stats t GROUP BY 2
  UNION ALL SELECT 'conversion_lag_stats', date, count(*), count(DISTINCT t) FROM conversion_lag_stats t GROUP BY 2
  UNION ALL SELECT 'asset_stats', date, count(*), count(DISTINCT t) FROM asset_stats t GROUP BY 2
  UNION ALL SELECT 'asset_conversion_stats', date, count(*), count(DISTINCT t) FROM asset_conversion_stats t GROUP BY 2
  UNION ALL SELECT 'skan_postbacks', date, count(*), count(DISTINCT t) FROM postbacks t GROUP BY 2
)
SELECT m.* FROM manifest m, win WHERE date BETWEEN w_start AND w_end
