-- One row per campaign with app, store, bidding label and target-action summary.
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
agg AS (
  SELECT campaign_id,
    count(DISTINCT conversion_id) FILTER (WHERE conversion_category = 'DOWNLOAD') AS n_i,
    count(DISTINCT conversion_id) FILTER (WHERE conversion_category <> 'DOWNLOAD') AS n_a,
    array_to_string(list_sort(list_distinct(list(conversion_id) FILTER (WHERE conversion_category = 'DOWNLOAD'))), ',') AS ids_i,
    array_to_string(list_sort(list_distinct(list(conversion_id) FILTER (WHERE conversion_category <> 'DOWNLOAD'))), ',') AS ids_a,
    array_to_string(list_sort(list_distinct(list(conversion_name) FILTER (WHERE conversion_category = 'DOWNLOAD'))), ' | ') AS names_i,
    array_to_string(list_sort(list_distinct(list(conversion_name) FILTER (WHERE conversion_category <> 'DOWNLOAD'))), ' | ') AS names_a,
    array_to_string(list_sort(list_distinct(list(conversion_source) FILTER (WHERE conversion_category = 'DOWNLOAD'))), ' | ') AS src_i,
    array_to_string(list_sort(list_distinct(list(conversion_source) FILTER (WHERE conversion_category <> 'DOWNLOAD'))), ' | ') AS src_a
  FROM targets GROUP BY 1
)
SELECT l.campaign_id, l.campaign_sub_type, l.app_id, l.app_store,
  CASE l.bidding_strategy
    WHEN 'OPTIMIZE_INSTALLS_TARGET_INSTALL_COST' THEN 'Installs'
    WHEN 'OPTIMIZE_IN_APP_CONVERSIONS_TARGET_INSTALL_COST' THEN 'Installs Advanced'
    WHEN 'OPTIMIZE_IN_APP_CONVERSIONS_TARGET_CONVERSION_COST' THEN 'Actions'
    WHEN 'OPTIMIZE_INSTALLS_WITHOUT_TARGET_INSTALL_COST' THEN 'Maximize Conversions'
    WHEN 'OPTIMIZE_RETURN_ON_ADVERTISING_SPEND' THEN 'Target ROAS'
    WHEN 'OPTIMIZE_PRE_REGISTRATION_CONVERSION_VOLUME' THEN 'Preregistrations'
    ELSE 'Unknown' END AS bidding_strategy,
  l.start_date,
  CASE WHEN n_i > 0 THEN ids_i END AS install_conversion_ids,
  CASE WHEN n_a > 0 THEN ids_a END AS inapp_conversion_ids,
  CASE WHEN n_a > 0 THEN names_a WHEN n_i > 0 THEN names_i END AS target_conversions,
  CASE WHEN n_a > 0 THEN src_a WHEN n_i > 0 THEN src_i END AS conversion_sources,
  CASE WHEN n_a > 0 THEN n_a WHEN n_i > 0 THEN n_i END AS n_of_target_conversions
FROM latest l LEFT JOIN agg USING (campaign_id)
