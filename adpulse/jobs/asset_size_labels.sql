-- Text bin, banner shape, aspect ratio and video length of every placed asset.
WITH placed AS (SELECT DISTINCT a.asset_id, a.field_type FROM (SELECT unnest(assets) AS a FROM ad_snapshots)),
cat AS (SELECT DISTINCT * FROM asset_catalog),
pc AS (SELECT p.asset_id, p.field_type, c.* EXCLUDE (asset_id) FROM placed p LEFT JOIN cat c USING (asset_id)),
r AS (SELECT *, round(width::DOUBLE / nullif(height, 0), 2) AS ratio,
             CASE WHEN video_duration_ms >= 0 THEN (video_duration_ms + 500) // 1000
                  ELSE -((-video_duration_ms + 500) // 1000) END AS secs FROM pc)
SELECT asset_id, field_type,
  CASE WHEN asset_type = 'TEXT' THEN
    CASE WHEN field_type = 'HEADLINE' THEN CASE WHEN length(text) < 20 THEN '0-20 symbols' ELSE '20+ symbols' END
         WHEN field_type = 'DESCRIPTION' THEN CASE WHEN length(text) < 30 THEN '0-30 symbols'
                                                    WHEN length(text) < 60 THEN '31-60 symbols' ELSE '60+ symbols' END
         ELSE 'Unknown (Text)' END END AS text_bin,
  CASE WHEN asset_type IN ('IMAGE', 'MEDIA_BUNDLE') THEN
    CASE WHEN ratio = 1 THEN width || 'x' || height || ' (Square)'
         WHEN ratio > 1 THEN width || 'x' || height || ' (Landscape)'
         WHEN ratio < 1 THEN width || 'x' || height || ' (Portrait)' END END AS banner_shape,
  CASE WHEN ratio IS NULL THEN 'Unknown' WHEN ratio = 1.78 THEN '16:9' WHEN ratio = 1.5 THEN '3:2'
       WHEN ratio = 1.33 THEN '4:3' WHEN ratio = 1.25 THEN '5:4' WHEN ratio = 1 THEN '1:1'
       WHEN ratio = 0.8 THEN '4:5' WHEN ratio = 0.75 THEN '3:4' WHEN ratio = 0.67 THEN '2:3'
       WHEN ratio = 0.56 THEN '9:16' ELSE 'Other' END AS aspect_ratio,
  secs AS video_seconds,
  CASE WHEN secs > 31 THEN '31+' WHEN secs > 25 THEN '26-30' WHEN secs > 20 THEN '21-25'
       WHEN secs > 15 THEN '16-20' WHEN secs > 10 THEN '11-15' WHEN secs > 6 THEN '07-10'
       WHEN secs > 0 THEN '06-' ELSE 'Unknown' END AS video_length
FROM r
