-- Sorted distinct countries and languages each campaign targets.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
latest_day AS (
  SELECT campaign_id, max(day) AS day FROM campaign_snapshots, params WHERE day <= as_of GROUP BY 1
),
latest AS (
  SELECT DISTINCT s.* FROM campaign_snapshots s JOIN latest_day USING (campaign_id, day)
),
g AS (
  SELECT campaign_id, array_to_string(list_sort(list_distinct(list(gt.country_code))), ' | ') AS geos
  FROM (SELECT campaign_id, unnest(geo_targets) AS geo FROM latest) x
  JOIN geo_target_constant gt ON gt.constant_id = x.geo GROUP BY 1
),
lg AS (
  SELECT campaign_id, array_to_string(list_sort(list_distinct(list(language))), ' | ') AS languages
  FROM (SELECT campaign_id, unnest(languages) AS language FROM latest) x
  WHERE language IS NOT NULL GROUP BY 1
),
geo_language AS (
  SELECT coalesce(g.campaign_id, lg.campaign_id) AS campaign_id, g.geos, lg.languages
  FROM g FULL JOIN lg USING (campaign_id)
)
SELECT campaign_id, geos, languages FROM geo_language
