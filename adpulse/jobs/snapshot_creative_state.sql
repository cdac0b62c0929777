-- Each ad's assets by role on the newest snapshot day, stamped with the run day.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
newest AS (SELECT max(day) AS day FROM ad_snapshots, params WHERE day <= as_of),
ads AS (SELECT DISTINCT ad_id, ad_group_id, ad_type, assets FROM ad_snapshots JOIN newest USING (day))
SELECT (SELECT as_of FROM params) AS day, ad_id, ad_group_id, ad_type,
  [a.asset_id FOR a IN assets IF a.field_type = 'HEADLINE'] AS headlines,
  [a.asset_id FOR a IN assets IF a.field_type = 'DESCRIPTION'] AS descriptions,
  [a.asset_id FOR a IN assets IF a.field_type = 'MARKETING_IMAGE'] AS images,
  [a.asset_id FOR a IN assets IF a.field_type = 'YOUTUBE_VIDEO'] AS videos,
  [a.asset_id FOR a IN assets IF a.field_type = 'MEDIA_BUNDLE'] AS media_bundles
FROM ads
