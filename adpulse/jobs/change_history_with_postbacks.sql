-- Change history with each day's SKAN postbacks.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
latest_day AS (
  SELECT campaign_id, max(day) AS day FROM campaign_snapshots, params WHERE day <= as_of GROUP BY 1
),
latest AS (
  SELECT DISTINCT s.* FROM campaign_snapshots s JOIN latest_day USING (campaign_id, day)
),
win AS (
  SELECT as_of, as_of - 90 AS w_start, as_of - 1 AS w_end FROM params
),
traffic AS (
  SELECT DISTINCT * FROM ad_group_stats, win WHERE date BETWEEN w_start AND w_end
),
lag_rows AS (
  SELECT DISTINCT * FROM conversion_lag_stats, win WHERE date BETWEEN w_start AND w_end
),
hier AS (
  SELECT ad_group_id, min(campaign_id) AS campaign_id FROM ad_group_mapping GROUP BY ALL
),
conv AS (
  SELECT campaign_id, date,
         sum(conversions) AS total_conversions,
         sum(CASE WHEN conversion_category = 'DOWNLOAD' THEN conversions ELSE 0 END) AS installs,
         sum(CASE WHEN conversion_category <> 'DOWNLOAD' THEN conversions ELSE 0 END) AS inapps
  FROM lag_rows JOIN hier USING (ad_group_id) WHERE campaign_id IS NOT NULL GROUP BY ALL
),
perf AS (
  SELECT t.*, conv.total_conversions, conv.installs, conv.inapps
  FROM (SELECT campaign_id, date, sum(coalesce(clicks, 0))::BIGINT AS clicks,
               sum(coalesce(impressions, 0))::BIGINT AS impressions, sum(coalesce(cost, 0))::BIGINT AS cost
        FROM traffic JOIN hier USING (ad_group_id) WHERE campaign_id IS NOT NULL GROUP BY ALL) t
  LEFT JOIN conv USING (campaign_id, date)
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
backfill AS (SELECT * FROM restored WHERE day IN (SELECT day FROM missing)),
day_state AS (
  SELECT DISTINCT campaign_id, day, budget_amount, target_cpa, target_roas FROM campaign_snapshots
  UNION ALL SELECT campaign_id, day, budget_amount, target_cpa, target_roas FROM backfill
),
joined AS (
  SELECT p.*, d.budget_amount AS budget, d.target_cpa, d.target_roas,
    l.budget_amount AS current_budget_amount, l.target_cpa AS current_target_cpa,
    l.target_roas AS current_target_roas, l.bidding_strategy AS goal, l.start_date
  FROM perf p LEFT JOIN day_state d ON d.campaign_id = p.campaign_id AND d.day = p.date
  LEFT JOIN latest l ON l.campaign_id = p.campaign_id
),
history AS (
  SELECT campaign_id, date, clicks, impressions, cost, total_conversions,
    CASE WHEN goal = 'OPTIMIZE_INSTALLS_TARGET_INSTALL_COST' THEN installs ELSE inapps END AS conversions,
    budget, target_cpa, target_roas, current_budget_amount, current_target_cpa, current_target_roas,
    CASE WHEN cost > budget THEN 1 ELSE 0 END AS is_budget_limited,
    CASE WHEN cost > budget * 1.2 THEN 1 ELSE 0 END AS is_budget_overshooting,
    CASE WHEN cost < budget * 0.5 THEN 1 ELSE 0 END AS is_budget_underspend,
    CASE WHEN cost::DOUBLE / nullif(total_conversions, 0) > target_cpa * 1.1 THEN 1 ELSE 0 END AS is_cpa_overshooting,
    CASE WHEN lag(budget) OVER w IS NOT NULL AND (budget IS NULL OR budget <> lag(budget) OVER w) THEN 1 ELSE 0 END AS budget_changes,
    CASE WHEN lag(target_cpa) OVER w IS NOT NULL AND (target_cpa IS NULL OR target_cpa <> lag(target_cpa) OVER w) THEN 1 ELSE 0 END AS bid_changes,
    ((SELECT as_of FROM params) - start_date::DATE)::INTEGER AS days_since_start_date
  FROM joined WINDOW w AS (PARTITION BY campaign_id ORDER BY date)
),
pb AS (SELECT campaign_id, date, sum(skan_postbacks) AS skan_postbacks
       FROM (SELECT DISTINCT s.* FROM skan_postbacks s, params WHERE date BETWEEN as_of - 90 AND as_of - 1) GROUP BY 1, 2)
SELECT h.*, coalesce(pb.skan_postbacks, 0) AS skan_postbacks
FROM history h LEFT JOIN pb USING (campaign_id, date)
