-- Network split rows summed to campaign and day.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
win AS (
  SELECT as_of, as_of - 90 AS w_start, as_of - 1 AS w_end FROM params
),
traffic AS (
  SELECT DISTINCT * FROM ad_group_stats, win WHERE date BETWEEN w_start AND w_end
),
lag_rows AS (
  SELECT DISTINCT * FROM conversion_lag_stats, win WHERE date BETWEEN w_start AND w_end
),
training AS (
  SELECT DISTINCT c.* FROM conversion_lag_stats c, params
  WHERE c.date BETWEEN params.as_of - 180 AND params.as_of - 30
),
bounds(conversion_lag, bound) AS (
  VALUES ('LESS_THAN_ONE_DAY', 1), ('ONE_TO_TWO_DAYS', 2), ('TWO_TO_THREE_DAYS', 3),
         ('THREE_TO_FOUR_DAYS', 4), ('FOUR_TO_FIVE_DAYS', 5), ('FIVE_TO_SIX_DAYS', 6),
         ('SIX_TO_SEVEN_DAYS', 7), ('SEVEN_TO_EIGHT_DAYS', 8), ('EIGHT_TO_NINE_DAYS', 9),
         ('NINE_TO_TEN_DAYS', 10), ('TEN_TO_ELEVEN_DAYS', 11), ('ELEVEN_TO_TWELVE_DAYS', 12),
         ('TWELVE_TO_THIRTEEN_DAYS', 13), ('THIRTEEN_TO_FOURTEEN_DAYS', 14),
         ('FOURTEEN_TO_TWENTY_ONE_DAYS', 21), ('TWENTY_ONE_TO_THIRTY_DAYS', 30),
         ('THIRTY_TO_FORTY_FIVE_DAYS', 45), ('FORTY_FIVE_TO_SIXTY_DAYS', 60),
         ('SIXTY_TO_NINETY_DAYS', 90)
),
hist AS (
  SELECT t.network, t.conversion_id, b.bound, sum(t.all_conversions) AS c
  FROM training t JOIN bounds b USING (conversion_lag)
  GROUP BY ALL
),
steps AS (
  SELECT network, conversion_id, bound, c,
         coalesce(lag(bound) OVER w, 0) AS prev_bound,
         sum(c) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - c AS prev_total,
         sum(c) OVER (PARTITION BY network, conversion_id) AS total
  FROM hist
  WINDOW w AS (PARTITION BY network, conversion_id ORDER BY bound)
),
curve AS (
  SELECT network, conversion_id, d AS lag_day,
         (prev_total + c * (d - prev_bound) / (bound - prev_bound)) / total AS share
  FROM steps, range(prev_bound + 1, bound + 1) AS r(d)
  WHERE total <> 0
),
per_action AS (
  SELECT date, ad_group_id, network, conversion_id, conversion_category,
         sum(conversions) AS conversions
  FROM lag_rows GROUP BY ALL
),
adjusted AS (
  SELECT p.*,
         CASE WHEN cv.share IS NULL OR cv.share = 0 THEN p.conversions
              ELSE round(p.conversions / cv.share) END AS adj
  FROM per_action p, params
  LEFT JOIN curve cv
    ON cv.network = p.network AND cv.conversion_id = p.conversion_id
   AND cv.lag_day = params.as_of - p.date
),
conv AS (
  SELECT date, ad_group_id, network,
         sum(conversions) AS conversions,
         sum(CASE WHEN conversion_category = 'DOWNLOAD' THEN conversions ELSE 0 END) AS installs,
         sum(CASE WHEN conversion_category = 'DOWNLOAD' THEN adj ELSE 0 END) AS installs_adjusted,
         sum(CASE WHEN conversion_category <> 'DOWNLOAD' THEN conversions ELSE 0 END) AS inapps,
         sum(CASE WHEN conversion_category <> 'DOWNLOAD' THEN adj ELSE 0 END) AS inapps_adjusted
  FROM adjusted GROUP BY ALL
),
tr AS (
  SELECT date, ad_group_id, network,
         sum(coalesce(clicks, 0))::BIGINT AS clicks,
         sum(coalesce(impressions, 0))::BIGINT AS impressions,
         sum(coalesce(cost, 0))::BIGINT AS cost,
         sum(coalesce(view_through_conversions, 0))::BIGINT AS view_through_conversions,
         sum(coalesce(video_views, 0))::BIGINT AS video_views,
         sum(coalesce(conversions_value, 0)) AS conversions_value
  FROM traffic GROUP BY ALL
),
hier AS (
  SELECT ad_group_id, min(campaign_id) AS campaign_id, min(account_id) AS account_id
  FROM ad_group_mapping GROUP BY ALL
),
split AS (
  SELECT tr.date, tr.ad_group_id, tr.network, h.campaign_id, h.account_id,
       tr.clicks, tr.impressions, tr.cost,
       conv.conversions, conv.installs, conv.installs_adjusted, conv.inapps, conv.inapps_adjusted,
       tr.view_through_conversions, tr.video_views, tr.conversions_value
FROM tr
LEFT JOIN conv USING (date, ad_group_id, network)
LEFT JOIN hier h USING (ad_group_id)
),
perf AS (
  SELECT campaign_id, date, sum(clicks) AS clicks, sum(impressions) AS impressions, sum(cost) AS cost,
    sum(installs) AS installs, sum(installs_adjusted) AS installs_adjusted, sum(inapps) AS inapps,
    sum(inapps_adjusted) AS inapps_adjusted, sum(conversions) AS total_conversions
  FROM split WHERE campaign_id IS NOT NULL GROUP BY 1, 2
)
SELECT campaign_id, date, clicks, impressions, cost, cost AS campaign_cost, installs, installs_adjusted,
  inapps, inapps_adjusted FROM perf
