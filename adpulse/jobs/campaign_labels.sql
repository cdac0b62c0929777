-- Store, status, campaign type and English flag per campaign.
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
),
c AS (SELECT campaign_id, min(campaign_status) AS campaign_status FROM ad_group_mapping
      WHERE campaign_id IS NOT NULL GROUP BY 1)
SELECT c.campaign_id,
  CASE l.app_store WHEN 'ANDROID_APP_STORE' THEN 'Android Store' WHEN 'APPLE_APP_STORE' THEN 'App Store'
       ELSE 'Other' END AS store,
  CASE c.campaign_status WHEN 'ENABLED' THEN 'Active' WHEN 'PAUSED' THEN 'Paused' WHEN 'REMOVED' THEN 'Deleted' END AS status,
  CASE l.bidding_strategy
    WHEN 'OPTIMIZE_INSTALLS_TARGET_INSTALL_COST' THEN 'UAC Installs'
    WHEN 'OPTIMIZE_IN_APP_CONVERSIONS_TARGET_INSTALL_COST' THEN 'UAC Installs Advanced'
    WHEN 'OPTIMIZE_IN_APP_CONVERSIONS_TARGET_CONVERSION_COST' THEN 'UAC Actions'
    WHEN 'OPTIMIZE_INSTALLS_WITHOUT_TARGET_INSTALL_COST' THEN 'UAC Maximize Conversions'
    WHEN 'OPTIMIZE_RETURN_ON_ADVERTISING_SPEND' THEN 'UAC ROAS'
    WHEN 'OPTIMIZE_PRE_REGISTRATION_CONVERSION_VOLUME' THEN 'UAC Pre-Registrations'
    ELSE 'Unknown' END AS campaign_type,
  contains(coalesce(g.languages, 'All'), 'en') OR contains(coalesce(g.languages, 'All'), 'All') AS english
FROM c LEFT JOIN latest l USING (campaign_id) LEFT JOIN geo_language g USING (campaign_id)
