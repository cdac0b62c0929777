-- Asset counts of each ad group's ad on its latest snapshot day.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
ads AS (SELECT DISTINCT a.* FROM ad_snapshots a, params WHERE day <= as_of),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ad_group_id ORDER BY day DESC, ad_id) AS rn FROM ads
)
SELECT ad_group_id, ad_id, day,
  len(list_filter(coalesce(assets, []), lambda x: x.field_type = 'HEADLINE')) AS n_headlines,
  len(list_filter(coalesce(assets, []), lambda x: x.field_type = 'DESCRIPTION')) AS n_descriptions,
  len(list_filter(coalesce(assets, []), lambda x: x.field_type = 'MARKETING_IMAGE')) AS n_images,
  len(list_filter(coalesce(assets, []), lambda x: x.field_type = 'YOUTUBE_VIDEO')) AS n_videos,
  len(list_filter(coalesce(assets, []), lambda x: x.field_type = 'MEDIA_BUNDLE')) AS n_html5,
  coalesce(ad_strength, 'UNSPECIFIED') AS ad_strength
FROM ranked WHERE rn = 1
