-- Every ad group x asset x field type ever placed, described, with its status on the latest day.
WITH ads AS (SELECT DISTINCT * FROM ad_snapshots),
e AS (SELECT day, ad_group_id, unnest(assets) AS a FROM ads),
f AS (SELECT day, ad_group_id, a.asset_id AS asset_id, a.field_type AS field_type, a.enabled AS enabled,
             a.performance_label AS performance_label FROM e),
latest AS (SELECT ad_group_id, max(day) AS day FROM f GROUP BY 1),
st AS (SELECT f.ad_group_id, asset_id, field_type, bool_or(enabled) AS en, max(performance_label) AS pl
       FROM f JOIN latest USING (ad_group_id, day) GROUP BY 1, 2, 3),
p AS (SELECT DISTINCT ad_group_id, asset_id, field_type FROM f),
cat AS (SELECT DISTINCT * FROM asset_catalog)
SELECT p.ad_group_id, p.asset_id, p.field_type, st.pl AS performance_label,
  CASE WHEN coalesce(st.en, false) THEN 'ENABLED' ELSE 'DELETED' END AS asset_status,
  CASE c.asset_type WHEN 'TEXT' THEN c.text WHEN 'IMAGE' THEN c.asset_name WHEN 'MEDIA_BUNDLE' THEN c.asset_name
    WHEN 'YOUTUBE_VIDEO' THEN c.youtube_video_title WHEN 'APP_DEEP_LINK' THEN c.deep_link_uri END AS asset,
  CASE c.asset_type WHEN 'IMAGE' THEN c.url WHEN 'YOUTUBE_VIDEO' THEN 'https://www.youtube.com/watch?v=' || c.youtube_video_id
    WHEN 'APP_DEEP_LINK' THEN c.deep_link_uri ELSE '' END AS asset_link,
  CASE c.asset_type WHEN 'IMAGE' THEN c.url
    WHEN 'YOUTUBE_VIDEO' THEN 'https://img.youtube.com/vi/' || c.youtube_video_id || '/hqdefault.jpg' END AS asset_preview_link,
  c.orientation AS asset_orientation,
  CASE WHEN c.video_duration_ms >= 0 THEN (c.video_duration_ms + 500) // 1000
       ELSE -((-c.video_duration_ms + 500) // 1000) END AS video_duration,
  c.asset_type,
  CASE WHEN c.asset_type = 'TEXT' THEN
         CASE WHEN p.field_type = 'HEADLINE' THEN CASE WHEN length(c.text) < 20 THEN '0-20 symbols' ELSE '20+ symbols' END
              WHEN p.field_type = 'DESCRIPTION' THEN CASE WHEN length(c.text) < 30 THEN '0-30 symbols'
                   WHEN length(c.text) < 60 THEN '31-60 symbols' ELSE '60+ symbols' END
              ELSE 'Unknown (Text)' END
       WHEN c.asset_type IN ('IMAGE', 'MEDIA_BUNDLE') THEN
         CASE WHEN round(c.width::DOUBLE / nullif(c.height, 0), 2) = 1 THEN c.width || 'x' || c.height || ' (Square)'
              WHEN round(c.width::DOUBLE / nullif(c.height, 0), 2) > 1 THEN c.width || 'x' || c.height || ' (Landscape)'
              WHEN round(c.width::DOUBLE / nullif(c.height, 0), 2) < 1 THEN c.width || 'x' || c.height || ' (Portrait)' END
       WHEN c.asset_type = 'YOUTUBE_VIDEO' THEN c.orientation END AS asset_dimensions
FROM p LEFT JOIN st USING (ad_group_id, asset_id, field_type) LEFT JOIN cat c ON c.asset_id = p.asset_id
