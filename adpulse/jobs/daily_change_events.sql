-- One change per campaign, field and day.
WITH log AS (SELECT DISTINCT * FROM bid_changes),
long AS (
  SELECT campaign_id, change_date_time, 'budget_amount' AS field, old_budget_amount::DOUBLE AS o, new_budget_amount::DOUBLE AS n FROM log
  UNION ALL SELECT campaign_id, change_date_time, 'target_cpa', old_target_cpa::DOUBLE, new_target_cpa::DOUBLE FROM log
  UNION ALL SELECT campaign_id, change_date_time, 'target_roas', old_target_roas, new_target_roas FROM log
)
SELECT campaign_id, field, change_date_time::DATE AS day,
  arg_min(o, (change_date_time, o)) AS old_value, arg_max(n, (change_date_time, n)) AS new_value
FROM long WHERE o > 0 AND n > 0 GROUP BY 1, 2, 3
