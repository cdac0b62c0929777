"""Compatibility views are projections of their reports: same rows, same totals, mapped labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adpulse.jobs import assets, campaigns, daily, history


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


@pytest.fixture(scope="module")
def sf(sf001):
    return sf001


def test_network_split_view(spark, sf):
    view, base = daily.compat_network_split(spark, sf), daily.ad_group_network_split(spark, sf)
    assert view.count() == base.count()
    assert total(view, "cost") == total(base, "cost")
    assert abs(total(view, "installs_adjusted") - total(base, "installs_adjusted")) < 1e-6
    assert view.filter(F.col("Network") == "CONTENT").count() == 0
    assert view.filter(F.col("Network") == "Display").count() > 0


def test_geo_view(spark, sf):
    view, base = daily.compat_geo_performance(spark, sf), daily.geo_performance(spark, sf)
    assert view.count() == base.count() and total(view, "cost") == total(base, "cost")


def test_change_history_view(spark, sf):
    view, base = campaigns.compat_change_history(spark, sf), campaigns.change_history(spark, sf)
    assert view.count() == base.count() and total(view, "cost") == total(base, "cost")
    bad = view.filter((F.col("conversions") > 0) & (F.abs(F.col("CPA") - F.col("cost") / F.col("conversions")) > 1e-9))
    assert bad.count() == 0
    assert total(view, "skan_postbacks") == total(campaigns.change_history_with_postbacks(spark, sf), "skan_postbacks")
    assert total(view, "TextChanges") == total(campaigns.change_history_with_assets(spark, sf), "text_changes")


def test_hygiene_view(spark, sf):
    view, base = assets.compat_hygiene(spark, sf), assets.creative_excellence(spark, sf)
    assert view.count() == base.count()
    ok = base.filter("enough_conversions").count()
    assert view.filter(F.col("EnoughConversions") == "OK").count() == ok
    assert view.filter(F.col("EnoughConversions") == ">10/day needed").count() == base.count() - ok


def test_grouping_and_policy_views(spark, sf):
    grouping = assets.performance_grouping_history(spark, sf)
    view = assets.compat_performance_grouping(spark, sf)
    assert view.count() == grouping.count() and total(view, "N") == total(grouping, "n")
    policy, statuses = assets.compat_policy_topics(spark, sf), assets.approval_statuses(spark, sf)
    assert policy.count() == statuses.count()
    assert policy.filter(F.col("PolicyTopicType") == "DISAPPROVED").count() == \
        statuses.filter(F.col("approval_status") == "DISAPPROVED").count()


def test_asset_views(spark, sf):
    view, base = assets.compat_assets(spark, sf), assets.asset_performance(spark, sf)
    assert view.count() == base.count() and total(view, "cost") == total(base, "cost")
    assert view.filter(F.abs(F.col("conversions") - F.col("installs") - F.col("InApp")) > 1e-9).count() == 0
    conv = assets.compat_asset_conversions(spark, sf)
    split = assets.asset_conversion_split(spark, sf)
    assert abs(total(conv, "all_conversions") - total(split, "all_conversions")) < 1e-6
    assert conv.filter("CampaignName is not null and AccountName is not null").count() > 0
    assert set(r[0] for r in conv.filter("all_conversions is not null").select("conversion_category").distinct().collect()) == {
        "Download", "Purchase", "Page View", "Other"}


def test_daily_run_writes_every_report(spark, sf, tmp_path):
    summary = {r.table: r for r in history.daily_reporting_run(spark, sf, history_root=str(tmp_path)).collect()}
    assert summary["ad_group_network_split"].rows == daily.ad_group_network_split(spark, sf).count()
    assert summary["change_history"].rows == campaigns.change_history(spark, sf).count()
    assert summary["bid_budgets"].rows > 0 and summary["conversion_lags"].rows > 0
    stored = history.stored_history(spark, str(tmp_path))
    assert stored.groupBy("date", "ad_group_id", "network").count().filter("count > 1").count() == 0
