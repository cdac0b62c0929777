-- Held-out check of the lag adjustment: the run of 30 days ago estimates its 14 most
-- recent days from the conversions known then; beside them, what the days came to.
WITH params AS (SELECT max(date) + 1 - 30 AS as_of FROM ad_group_stats),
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
  FROM training t JOIN bounds b USING (conversion_lag) GROUP BY ALL
),
steps AS (
  SELECT network, conversion_id, bound, c,
         coalesce(lag(bound) OVER w, 0) AS prev_bound,
         sum(c) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - c AS prev_total,
         sum(c) OVER (PARTITION BY network, conversion_id) AS total
  FROM hist WINDOW w AS (PARTITION BY network, conversion_id ORDER BY bound)
),
curve AS (
  SELECT network, conversion_id, d::INTEGER AS lag_day,
         (prev_total + c * (d - prev_bound) / (bound - prev_bound)) / total AS lag_adjustment
  FROM steps, range(prev_bound + 1, bound + 1) AS r(d) WHERE total <> 0
),
rows AS (
  SELECT DISTINCT c.* FROM conversion_lag_stats c, params WHERE c.date BETWEEN as_of - 14 AND as_of - 1
),
known AS (
  SELECT r.* FROM rows r JOIN bounds b USING (conversion_lag), params WHERE b.bound <= as_of - r.date
),
per_action AS (
  SELECT date, ad_group_id, network, conversion_id, conversion_category, sum(conversions) AS conversions
  FROM known GROUP BY ALL
),
adjusted AS (
  SELECT p.*, CASE WHEN cv.lag_adjustment IS NULL OR cv.lag_adjustment = 0 THEN p.conversions
                   ELSE round(p.conversions / cv.lag_adjustment) END AS adj
  FROM per_action p, params
  LEFT JOIN curve cv ON cv.network = p.network AND cv.conversion_id = p.conversion_id
                    AND cv.lag_day = params.as_of - p.date
),
est AS (SELECT date, network, sum(conversions) AS observed, sum(adj) AS estimate FROM adjusted GROUP BY ALL),
act AS (SELECT date, network, sum(conversions) AS actual FROM rows GROUP BY ALL)
SELECT act.date, act.network, coalesce(est.observed, 0) AS observed, coalesce(est.estimate, 0) AS estimate,
  act.actual, coalesce(est.observed, 0) - act.actual AS observed_error,
  coalesce(est.estimate, 0) - act.actual AS estimate_error
FROM act LEFT JOIN est USING (date, network)
