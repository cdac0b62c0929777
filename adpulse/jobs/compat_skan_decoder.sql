-- The SKAN decoder report with the campaign's app id appended.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
latest_day AS (
  SELECT campaign_id, max(day) AS day FROM campaign_snapshots, params WHERE day <= as_of GROUP BY 1
),
latest AS (
  SELECT DISTINCT s.* FROM campaign_snapshots s JOIN latest_day USING (campaign_id, day)
),
pbk AS (SELECT DISTINCT * FROM skan_postbacks),
sch AS (SELECT DISTINCT app_id, skan_conversion_value, skan_mapped_event, skan_event_count, skan_event_value_low,
               skan_event_value_high, skan_event_value_mean FROM skan_schema),
decoded AS (
  SELECT p.date, p.campaign_id, l.app_id, p.skan_conversion_value, p.skan_source_app_id, p.skan_user_type,
    p.skan_ad_event_type, p.skan_ad_network_attribution_credit, p.skan_postbacks, s.skan_mapped_event,
    s.skan_event_count, s.skan_event_value_low, s.skan_event_value_high, s.skan_event_value_mean,
    l.bidding_strategy
  FROM pbk p LEFT JOIN latest l USING (campaign_id)
  LEFT JOIN sch s ON s.app_id = l.app_id AND s.skan_conversion_value = p.skan_conversion_value
),
decoder AS (
  SELECT date, campaign_id, skan_conversion_value, skan_source_app_id, skan_user_type, skan_ad_event_type,
    skan_ad_network_attribution_credit, skan_mapped_event,
    sum(skan_event_count) AS skan_event_count, sum(skan_event_value_low) AS skan_event_value_low,
    sum(skan_event_value_high) AS skan_event_value_high, sum(skan_event_value_mean) AS skan_event_value_mean,
    sum(skan_postbacks) AS skan_postbacks,
    sum(CASE WHEN skan_conversion_value IS NULL THEN skan_postbacks ELSE 0 END) AS sum_null_values,
    sum(CASE WHEN skan_conversion_value = 0 THEN skan_postbacks ELSE 0 END) AS sum_zero_values,
    sum(CASE WHEN skan_conversion_value <> 0 THEN skan_postbacks ELSE 0 END) AS skan_values_wo_null_zero,
    sum(CASE WHEN bidding_strategy = 'OPTIMIZE_INSTALLS_TARGET_INSTALL_COST' THEN skan_postbacks ELSE 0 END) AS tcpi_skan_postbacks,
    sum(CASE WHEN bidding_strategy = 'OPTIMIZE_INSTALLS_TARGET_INSTALL_COST'
              AND skan_conversion_value IS NULL THEN skan_postbacks ELSE 0 END) AS tcpi_sum_null_values,
    sum(CASE WHEN bidding_strategy = 'OPTIMIZE_INSTALLS_TARGET_INSTALL_COST'
              AND skan_conversion_value = 0 THEN skan_postbacks ELSE 0 END) AS tcpi_sum_zero_values,
    sum(CASE WHEN bidding_strategy = 'OPTIMIZE_INSTALLS_TARGET_INSTALL_COST'
              AND skan_conversion_value <> 0 THEN skan_postbacks ELSE 0 END) AS tcpi_skan_values_wo_null_zero,
    sum(CASE WHEN bidding_strategy = 'OPTIMIZE_IN_APP_CONVERSIONS_TARGET_INSTALL_COST' THEN skan_postbacks ELSE 0 END) AS tcpi_advanced_skan_postbacks,
    sum(CASE WHEN bidding_strategy = 'OPTIMIZE_IN_APP_CONVERSIONS_TARGET_INSTALL_COST'
              AND skan_conversion_value IS NULL THEN skan_postbacks ELSE 0 END) AS tcpi_advanced_sum_null_values,
    sum(CASE WHEN bidding_strategy = 'OPTIMIZE_IN_APP_CONVERSIONS_TARGET_INSTALL_COST'
              AND skan_conversion_value = 0 THEN skan_postbacks ELSE 0 END) AS tcpi_advanced_sum_zero_values,
    sum(CASE WHEN bidding_strategy = 'OPTIMIZE_IN_APP_CONVERSIONS_TARGET_INSTALL_COST'
              AND skan_conversion_value <> 0 THEN skan_postbacks ELSE 0 END) AS tcpi_advanced_skan_values_wo_null_zero,
    sum(CASE WHEN bidding_strategy IN ('OPTIMIZE_IN_APP_CONVERSIONS_TARGET_CONVERSION_COST',
                                        'OPTIMIZE_INSTALLS_WITHOUT_TARGET_INSTALL_COST') THEN skan_postbacks ELSE 0 END) AS tcpa_skan_postbacks,
    sum(CASE WHEN bidding_strategy IN ('OPTIMIZE_IN_APP_CONVERSIONS_TARGET_CONVERSION_COST',
                                        'OPTIMIZE_INSTALLS_WITHOUT_TARGET_INSTALL_COST')
              AND skan_conversion_value IS NULL THEN skan_postbacks ELSE 0 END) AS tcpa_sum_null_values,
    sum(CASE WHEN bidding_strategy IN ('OPTIMIZE_IN_APP_CONVERSIONS_TARGET_CONVERSION_COST',
                                        'OPTIMIZE_INSTALLS_WITHOUT_TARGET_INSTALL_COST')
              AND skan_conversion_value = 0 THEN skan_postbacks ELSE 0 END) AS tcpa_sum_zero_values,
    sum(CASE WHEN bidding_strategy IN ('OPTIMIZE_IN_APP_CONVERSIONS_TARGET_CONVERSION_COST',
                                        'OPTIMIZE_INSTALLS_WITHOUT_TARGET_INSTALL_COST')
              AND skan_conversion_value <> 0 THEN skan_postbacks ELSE 0 END) AS tcpa_skan_values_wo_null_zero,
    sum(CASE WHEN bidding_strategy = 'OPTIMIZE_RETURN_ON_ADVERTISING_SPEND' THEN skan_postbacks ELSE 0 END) AS troas_skan_postbacks,
    sum(CASE WHEN bidding_strategy = 'OPTIMIZE_RETURN_ON_ADVERTISING_SPEND'
              AND skan_conversion_value IS NULL THEN skan_postbacks ELSE 0 END) AS troas_sum_null_values,
    sum(CASE WHEN bidding_strategy = 'OPTIMIZE_RETURN_ON_ADVERTISING_SPEND'
              AND skan_conversion_value = 0 THEN skan_postbacks ELSE 0 END) AS troas_sum_zero_values,
    sum(CASE WHEN bidding_strategy = 'OPTIMIZE_RETURN_ON_ADVERTISING_SPEND'
              AND skan_conversion_value <> 0 THEN skan_postbacks ELSE 0 END) AS troas_skan_values_wo_null_zero
  FROM decoded GROUP BY ALL
)
SELECT d.*, l.app_id AS "AppId" FROM decoder d LEFT JOIN latest l USING (campaign_id)
