-- Distinct placements per day, ad group and performance label.
WITH ads AS (SELECT DISTINCT * FROM ad_snapshots),
e AS (SELECT day, ad_group_id, unnest(assets) AS a FROM ads),
p AS (SELECT DISTINCT day, ad_group_id, a.performance_label AS performance_label, a.asset_id, a.field_type FROM e)
SELECT day, ad_group_id, performance_label, count(*) AS n FROM p GROUP BY 1, 2, 3
