"""The published reports, against SQL put together from the statements of the reports they draw on."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from adpulse.jobs import assets, campaigns, daily

HISTORY = """
WITH a AS ({change_history_with_assets}), p AS ({change_history_with_postbacks}), s AS ({campaign_settings}),
g AS ({campaign_geo_language}), l AS ({lag_adjusted_conversions}),
h AS (
  SELECT campaign_id, min(campaign_name) AS campaign_name, min(campaign_status) AS campaign_status, min(account_id) AS account_id,
    min(account_name) AS account_name, min(currency) AS currency FROM ad_group_mapping GROUP BY 1),
m AS (SELECT DISTINCT ad_group_id, campaign_id FROM ad_group_mapping),
results AS (
  SELECT m.campaign_id, l.date, sum(installs) AS installs, sum(installs_adjusted) AS installs_adjusted, sum(inapps) AS inapps,
    sum(inapps_adjusted) AS inapps_adjusted FROM l JOIN m USING (ad_group_id) GROUP BY 1, 2),
t AS (
  SELECT m.campaign_id, date, sum(coalesce(view_through_conversions, 0)) AS view_through_conversions,
    sum(coalesce(conversions_value, 0)) AS conversions_value
  FROM (SELECT DISTINCT * FROM ad_group_stats) JOIN m USING (ad_group_id) GROUP BY 1, 2)
SELECT a.date AS day, h.account_id, h.account_name, k.ocid, h.currency, a.campaign_id, h.campaign_name, h.campaign_status,
  s.campaign_sub_type, coalesce(g.geos, 'All') AS geos, coalesce(g.languages, 'All') AS languages, s.app_id, s.app_store,
  s.bidding_strategy, s.target_conversions, '' AS firebase_bidding_status, s.start_date, a.days_since_start_date,
  s.n_of_target_conversions, round(a.current_budget_amount::DECIMAL(30, 6) / 1000000, 2) AS current_budget_amount,
  round(a.current_target_cpa::DECIMAL(30, 6) / 1000000, 2) AS current_target_cpa, a.current_target_roas,
  round(a.budget::DECIMAL(30, 6) / 1000000, 2) AS budget, round(a.target_cpa::DECIMAL(30, 6) / 1000000, 2) AS target_cpa,
  a.target_roas, a.is_budget_limited, a.is_budget_overshooting, a.is_budget_underspend, a.is_cpa_overshooting, a.bid_changes,
  a.budget_changes, a.clicks, a.impressions, round(a.cost::DECIMAL(30, 6) / 1000000, 2) AS cost, a.total_conversions,
  coalesce(CASE s.bidding_strategy WHEN 'Installs' THEN r.installs ELSE r.inapps END, 0) AS conversions,
  coalesce(CASE s.bidding_strategy WHEN 'Installs' THEN r.installs_adjusted ELSE r.inapps_adjusted END, 0) AS conversions_adjusted,
  coalesce(r.installs, 0) AS installs, coalesce(r.installs_adjusted, 0) AS installs_adjusted, coalesce(r.inapps, 0) AS inapps,
  coalesce(r.inapps_adjusted, 0) AS inapps_adjusted, t.view_through_conversions, t.conversions_value,
  a.text_changes, a.image_changes, a.html5_changes, a.video_changes, p.skan_postbacks
FROM a JOIN p USING (campaign_id, date) LEFT JOIN s USING (campaign_id) LEFT JOIN g USING (campaign_id)
LEFT JOIN h USING (campaign_id) LEFT JOIN (SELECT DISTINCT * FROM account_links) k USING (account_id)
LEFT JOIN results r USING (campaign_id, date) LEFT JOIN t USING (campaign_id, date)
"""
STORES = """
WITH s AS ({ad_group_network_split}), c AS ({campaign_settings}),
h AS (SELECT DISTINCT ad_group_id, currency FROM ad_group_mapping),
x AS (
  SELECT s.date, c.app_store, c.app_id, h.currency, count(DISTINCT s.campaign_id) AS campaigns, sum(clicks) AS clicks,
    sum(impressions) AS impressions, sum(cost) / 1e6 AS cost, sum(coalesce(installs, 0)) AS installs,
    sum(coalesce(installs_adjusted, 0)) AS installs_adjusted, sum(coalesce(inapps, 0)) AS inapps,
    sum(coalesce(inapps_adjusted, 0)) AS inapps_adjusted, sum(conversions_value) AS conversions_value
  FROM s LEFT JOIN h USING (ad_group_id) LEFT JOIN c ON c.campaign_id = s.campaign_id GROUP BY 1, 2, 3, 4)
SELECT *, clicks / nullif(impressions, 0) AS ctr, installs / nullif(clicks, 0) AS install_rate,
  cost / nullif(installs, 0) AS cost_per_install, cost / nullif(inapps, 0) AS cost_per_inapp,
  conversions_value / nullif(cost, 0) AS roas FROM x
"""


class _Statements(dict):
    def __missing__(self, name: str) -> str:
        return (Path(daily.__file__).parent / f"{name}.sql").read_text()


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


KEYS = "date date, network string, ad_group_id long, asset_id long, field_type string"
DAY, AS_OF = dt.date(2024, 5, 1), dt.date(2024, 5, 4)


@pytest.fixture(scope="module")
def traffic(spark):
    """Two assets of one ad group; the second has no conversions by action."""
    return spark.createDataFrame(
        [(DAY, "SEARCH", 1, 10, "HEADLINE", 5, DAY, 9, 99, 2_000_000, 4.0, 5.0, 1, 10.0),
         (DAY, "SEARCH", 1, 12, "HEADLINE", 5, DAY, 1, 10, 1_000_000, 6.0, 0.0, 0, 0.0)],
        f"{KEYS}, campaign_id long, loaded_on date, clicks long, impressions long, cost long, installs double, inapps double, "
        "view_through_conversions long, conversions_value double")


def test_landed_conversions_keep_every_action(spark, sf001):
    view = assets.compat_asset_conversions(spark, sf001)
    assert {r[0] for r in view.select("conversion_category").distinct().collect()} == {
        "Download", "Purchase", "Page View", "Other", None}
    spent = assets.asset_performance(spark, sf001).agg(F.sum("cost")).first()[0]
    keys = ["Day", "AdGroupId", "FeedDataOriginal", "AssetType", "network"]
    assert view.groupBy(*keys).agg(F.max("cost").alias("cost")).agg(F.sum("cost")).first()[0] == spent
    assert view.where("CID is not null").count() > 0
