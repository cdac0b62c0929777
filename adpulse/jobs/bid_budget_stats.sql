-- Mean and total budget, mean bid and overspent days over the last week.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
s AS (SELECT DISTINCT campaign_id, day, budget_amount, target_cpa, target_roas
      FROM campaign_snapshots, params WHERE day BETWEEN as_of - 7 AND as_of),
t AS (SELECT DISTINCT a.* FROM ad_group_stats a, params WHERE date BETWEEN as_of - 7 AND as_of),
m AS (SELECT DISTINCT ad_group_id, campaign_id FROM ad_group_mapping),
cost AS (SELECT m.campaign_id, t.date, sum(t.cost) AS cost FROM t JOIN m USING (ad_group_id) GROUP BY 1, 2)
SELECT s.campaign_id, avg(budget_amount) AS average_budget_7_days, sum(budget_amount) AS sum_budget_7_days,
  CASE WHEN coalesce(bool_or(target_cpa > 0), false) THEN avg(target_cpa) FILTER (WHERE target_cpa > 0)
       ELSE avg(target_roas) END AS average_bid_7_days,
  count(*) FILTER (WHERE c.cost > s.budget_amount) AS budget_overspend_7_days
FROM s LEFT JOIN cost c ON c.campaign_id = s.campaign_id AND c.date = s.day GROUP BY 1
