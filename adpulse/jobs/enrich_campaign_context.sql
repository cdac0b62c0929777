-- Every landed traffic row (repeats once) with campaign context.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
latest_day AS (
  SELECT campaign_id, max(day) AS day FROM campaign_snapshots, params WHERE day <= as_of GROUP BY 1
),
latest AS (
  SELECT DISTINCT s.* FROM campaign_snapshots s JOIN latest_day USING (campaign_id, day)
),
t AS (
  SELECT campaign_id,
         string_split(unnest(CASE WHEN len(target_conversions) > 0 THEN target_conversions
                                  ELSE [NULL::VARCHAR] END), '/')[4] AS conversion_id
  FROM latest
),
targets AS (
  SELECT DISTINCT t.campaign_id, t.conversion_id, a.conversion_name, a.conversion_category, a.conversion_source
  FROM t LEFT JOIN conversion_actions a USING (conversion_id)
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
settings AS (
  SELECT l.campaign_id, l.app_id, l.app_store,
    CASE l.bidding_strategy
      WHEN 'OPTIMIZE_INSTALLS_TARGET_INSTALL_COST' THEN 'Installs'
      WHEN 'OPTIMIZE_IN_APP_CONVERSIONS_TARGET_INSTALL_COST' THEN 'Installs Advanced'
      WHEN 'OPTIMIZE_IN_APP_CONVERSIONS_TARGET_CONVERSION_COST' THEN 'Actions'
      WHEN 'OPTIMIZE_INSTALLS_WITHOUT_TARGET_INSTALL_COST' THEN 'Maximize Conversions'
      WHEN 'OPTIMIZE_RETURN_ON_ADVERTISING_SPEND' THEN 'Target ROAS'
      WHEN 'OPTIMIZE_PRE_REGISTRATION_CONVERSION_VOLUME' THEN 'Preregistrations'
      ELSE 'Unknown' END AS bidding_strategy,
    (SELECT CASE WHEN count(DISTINCT conversion_id) FILTER (WHERE conversion_category <> 'DOWNLOAD') > 0
                 THEN array_to_string(list_sort(list_distinct(list(conversion_name) FILTER (WHERE conversion_category <> 'DOWNLOAD'))), ' | ')
                 WHEN count(DISTINCT conversion_id) FILTER (WHERE conversion_category = 'DOWNLOAD') > 0
                 THEN array_to_string(list_sort(list_distinct(list(conversion_name) FILTER (WHERE conversion_category = 'DOWNLOAD'))), ' | ')
            END FROM targets t WHERE t.campaign_id = l.campaign_id) AS target_conversions
  FROM latest l
),
h AS (SELECT DISTINCT ad_group_id, ad_group_name, ad_group_status, campaign_id, campaign_name, campaign_status,
             account_id, account_name, currency FROM ad_group_mapping),
f AS (SELECT DISTINCT * FROM ad_group_stats)
SELECT f.*, h.account_id, h.account_name, h.currency, h.campaign_id, h.campaign_name, h.campaign_status,
  h.ad_group_name, h.ad_group_status, s.app_id, s.app_store, s.bidding_strategy, s.target_conversions,
  coalesce(g.geos, 'All') AS geos, coalesce(g.languages, 'All') AS languages, '' AS firebase_bidding_status
FROM f LEFT JOIN h USING (ad_group_id)
LEFT JOIN settings s ON s.campaign_id = h.campaign_id
LEFT JOIN geo_language g ON g.campaign_id = h.campaign_id
