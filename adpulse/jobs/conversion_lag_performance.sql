-- Conversions per day, ad group, network, action and lag range with action settings.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
lag_rows AS (
  SELECT DISTINCT c.* FROM conversion_lag_stats c, params WHERE c.date BETWEEN as_of - 90 AND as_of - 1
),
r AS (
  SELECT *, CASE conversion_lag
    WHEN 'LESS_THAN_ONE_DAY' THEN '< 1 Day' WHEN 'ONE_TO_TWO_DAYS' THEN '1-2 Days'
    WHEN 'TWO_TO_THREE_DAYS' THEN '2-3 Days' WHEN 'THREE_TO_FOUR_DAYS' THEN '3-4 Days'
    WHEN 'FOUR_TO_FIVE_DAYS' THEN '4-5 Days' WHEN 'FIVE_TO_SIX_DAYS' THEN '5-6 Days'
    WHEN 'SIX_TO_SEVEN_DAYS' THEN '6-7 Days' WHEN 'SEVEN_TO_EIGHT_DAYS' THEN '7-8 Days'
    WHEN 'EIGHT_TO_NINE_DAYS' THEN '8-9 Days' WHEN 'NINE_TO_TEN_DAYS' THEN '9-10 Days'
    WHEN 'TEN_TO_ELEVEN_DAYS' THEN '10-11 Days' WHEN 'ELEVEN_TO_TWELVE_DAYS' THEN '11-12 Days'
    WHEN 'TWELVE_TO_THIRTEEN_DAYS' THEN '12-13 Days' WHEN 'THIRTEEN_TO_FOURTEEN_DAYS' THEN '13-14 Days'
    WHEN 'FOURTEEN_TO_TWENTY_ONE_DAYS' THEN '14-21 Days' WHEN 'TWENTY_ONE_TO_THIRTY_DAYS' THEN '21-30 Days'
    WHEN 'THIRTY_TO_FORTY_FIVE_DAYS' THEN '30-45 Days' ELSE '45+ Days' END AS conversion_lag_range
  FROM lag_rows
),
s AS (
  SELECT date, ad_group_id, network, conversion_id, conversion_lag_range,
    sum(all_conversions) AS all_conversions,
    sum(CASE WHEN conversion_category = 'DOWNLOAD' THEN all_conversions ELSE 0 END) AS all_installs,
    sum(CASE WHEN conversion_category <> 'DOWNLOAD' THEN all_conversions ELSE 0 END) AS all_inapps,
    sum(all_conversions_value) AS all_conversions_value
  FROM r GROUP BY ALL
)
SELECT s.date, s.ad_group_id, s.network, s.conversion_id, s.conversion_lag_range,
  a.conversion_name, a.conversion_status, a.counting_type, a.click_through_lookback_days,
  s.all_conversions, s.all_installs, s.all_inapps, s.all_conversions_value
FROM s LEFT JOIN conversion_actions a USING (conversion_id)
