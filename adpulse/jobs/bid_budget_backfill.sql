-- Rebuilt budget and bid rows for the missing snapshot days of the last 28 days.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
latest_day AS (
  SELECT campaign_id, max(day) AS day FROM campaign_snapshots, params WHERE day <= as_of GROUP BY 1
),
latest AS (
  SELECT DISTINCT s.* FROM campaign_snapshots s JOIN latest_day USING (campaign_id, day)
),
log AS (SELECT DISTINCT * FROM bid_changes),
long AS (
  SELECT campaign_id, change_date_time, 'budget_amount' AS field, old_budget_amount::DOUBLE AS o, new_budget_amount::DOUBLE AS n FROM log
  UNION ALL SELECT campaign_id, change_date_time, 'target_cpa', old_target_cpa::DOUBLE, new_target_cpa::DOUBLE FROM log
  UNION ALL SELECT campaign_id, change_date_time, 'target_roas', old_target_roas, new_target_roas FROM log
),
events AS (
  SELECT campaign_id, field, change_date_time::DATE AS day,
    arg_min(o, (change_date_time, o)) AS old_value, arg_max(n, (change_date_time, n)) AS new_value
  FROM long WHERE o > 0 AND n > 0 GROUP BY 1, 2, 3
),
missing AS (
  SELECT (as_of - d::INTEGER)::DATE AS day FROM params, range(1, 29) r(d)
  EXCEPT SELECT day FROM campaign_snapshots WHERE day IS NOT NULL
),
h AS (SELECT DISTINCT ad_group_id, campaign_id, campaign_status FROM ad_group_mapping),
active AS (
  SELECT DISTINCT h.campaign_id FROM ad_group_stats s JOIN h USING (ad_group_id), params
  WHERE s.date BETWEEN as_of - 28 AND as_of - 1 AND s.impressions > 0 AND h.campaign_id IS NOT NULL
),
newest_day AS (SELECT max(day) AS day FROM campaign_snapshots, params WHERE day <= as_of),
wanted AS (
  SELECT campaign_id FROM campaign_snapshots JOIN newest_day USING (day)
  UNION SELECT campaign_id FROM active
),
spine AS (
  SELECT c.campaign_id, f.field, (p.as_of - d::INTEGER)::DATE AS day
  FROM wanted c, params p, range(1, 29) r(d),
       (VALUES ('budget_amount'), ('target_cpa'), ('target_roas')) f(field)
),
vals AS (
  SELECT s.campaign_id, s.field, s.day,
    (SELECT arg_max(e.new_value, e.day) FROM events e
      WHERE e.campaign_id = s.campaign_id AND e.field = s.field AND e.day <= s.day) AS before,
    (SELECT arg_min(e.old_value, e.day) FROM events e
      WHERE e.campaign_id = s.campaign_id AND e.field = s.field AND e.day > s.day) AS after
  FROM spine s
),
restored AS (
  SELECT v.campaign_id, v.day,
    round(max(CASE WHEN field = 'budget_amount' THEN coalesce(before, after, l.budget_amount) END))::BIGINT AS budget_amount,
    round(max(CASE WHEN field = 'target_cpa' THEN coalesce(before, after, l.target_cpa) END))::BIGINT AS target_cpa,
    max(CASE WHEN field = 'target_roas' THEN coalesce(before, after, l.target_roas) END) AS target_roas
  FROM vals v LEFT JOIN latest l USING (campaign_id) GROUP BY 1, 2
),
backfill AS (SELECT * FROM restored WHERE day IN (SELECT day FROM missing))
SELECT campaign_id, day, budget_amount, target_cpa, target_roas FROM backfill
