-- Large day-to-day jumps of budget and bids over the last week of snapshots.
WITH params AS (SELECT max(date) + 1 AS as_of FROM ad_group_stats),
s AS (SELECT DISTINCT campaign_id, day, budget_amount, target_cpa, target_roas
      FROM campaign_snapshots, params WHERE day BETWEEN as_of - 7 AND as_of),
w AS (SELECT *, lag(budget_amount) OVER o AS pb, lag(target_cpa) OVER o AS pc, lag(target_roas) OVER o AS pr
      FROM s WINDOW o AS (PARTITION BY campaign_id ORDER BY day)),
f AS (SELECT campaign_id, target_cpa,
  CASE WHEN pb IS NOT NULL AND budget_amount IS NOT NULL AND pb <> 0
        AND (budget_amount::DOUBLE / pb > 1.2 OR budget_amount::DOUBLE / pb < 0.8) THEN 1 ELSE 0 END AS b,
  CASE WHEN pc > 0 AND target_cpa > 0 AND (target_cpa::DOUBLE / pc > 1.2 OR target_cpa::DOUBLE / pc < 0.8) THEN 1 ELSE 0 END AS c,
  CASE WHEN pr > 0 AND target_roas > 0 AND (target_roas / pr > 1.2 OR target_roas / pr < 0.8) THEN 1 ELSE 0 END AS r
  FROM w)
SELECT campaign_id, sum(b) AS dramatic_budget_changes, sum(c) AS dramatic_cpa_changes,
  sum(r) AS dramatic_roas_changes,
  CASE WHEN coalesce(bool_or(target_cpa > 0), false) THEN sum(c) ELSE sum(r) END AS dramatic_bid_changes
FROM f GROUP BY 1
