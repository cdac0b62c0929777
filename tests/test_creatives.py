"""Hand-worked cases for creatives, extract scopes and daily snapshots, on small rows made up for each test."""

from __future__ import annotations

import datetime as dt
from adpulse.operators import assets, conversions, scope

DAY = [dt.date(2024, 5, n) for n in range(1, 6)]
SLOT = ("struct<asset_id:long,field_type:string,enabled:boolean,performance_label:string,"
        "approval_status:string,review_status:string,policy_topics:array<string>>")
ADS = ("ad_id long, ad_group_id long, day date, ad_type string, approval_status string, review_status string, "
       f"policy_topic_type array<string>, policy_topics array<string>, assets array<{SLOT}>")


def slot(asset_id, field_type="HEADLINE", status="APPROVED"):
    return (asset_id, field_type, True, "GOOD", status, "REVIEWED", None)


def ads(spark, *rows):
    return spark.createDataFrame(
        [(ad, group, day, "APP_AD", status, "REVIEWED", None, ["TOPIC"], slots) for ad, group, day, status, slots in rows],
        ADS)


def test_asset_changes_compare_snapshot_days(spark):
    hierarchy = spark.createDataFrame([(1, 10), (2, 10), (3, None)], "ad_group_id long, campaign_id long")
    rows = ads(
        spark,
        (1, 1, DAY[0], "APPROVED", [slot(100), slot(101)]),
        (1, 1, DAY[2], "APPROVED", [slot(100), slot(102)]),  # one replaced: 2
        (1, 1, DAY[2], "APPROVED", [slot(100), slot(102)]),  # an exact copy
        (5, 1, DAY[2], "APPROVED", [slot(102)]),  # a second ad with the new asset: 1 more
        (1, 1, DAY[3], "APPROVED", None),  # all three gone
        (2, 2, DAY[3], "APPROVED", [slot(7, "YOUTUBE_VIDEO")]),  # first day of its ad group: 0
        (3, 3, DAY[3], "APPROVED", [slot(8)]))
    changes = assets.asset_changes(rows, hierarchy)
    got = {r.day: (r.text_changes, r.video_changes) for r in changes.collect()}
    assert got == {DAY[0]: (0, 0), DAY[2]: (3, 0), DAY[3]: (3, 0)}
    windowed = assets.asset_changes(rows, hierarchy, DAY[1], DAY[2])
    assert {r.day: r.text_changes for r in windowed.collect()} == {DAY[2]: 3}


def test_disapprovals_count_each_ad(spark):
    hierarchy = spark.createDataFrame([(1, 70), (2, 80)], "ad_group_id long, account_id long")
    rows = ads(
        spark,
        (1, 1, DAY[0], "DISAPPROVED", [slot(100, status="DISAPPROVED")]),
        (2, 1, DAY[0], "DISAPPROVED", [slot(100, status="DISAPPROVED")]),  # equal status, another ad
        (3, 2, DAY[0], "DISAPPROVED", None),
        (4, 2, DAY[0], "APPROVED", [slot(5)]))
    got = {r.account_id: (r.disapproved_ads, r.disapproved_assets, r.share)
           for r in assets.disapproval_share(rows, hierarchy).collect()}
    assert got == {70: (2, 1, 0.75), 80: (1, 0, 0.25)}


def test_extract_scopes(spark):
    current = spark.createDataFrame([(1, "APPLE_APP_STORE"), (2, "GOOGLE_APP_STORE")], "campaign_id long, app_store string")
    facts = spark.createDataFrame([(c, d) for c in (1, 2, 3) for d in DAY], "campaign_id long, date date")
    postbacks = scope.scope_report(facts, "skan_postbacks", DAY[1], DAY[2], current)
    assert sorted(map(tuple, postbacks.collect())) == [(1, DAY[1]), (1, DAY[2])]
    assert scope.scope_report(facts, "asset_stats", end=DAY[0], current=current).count() == 2
    catalog = spark.createDataFrame([("TEXT",), ("CALLOUT",), (None,)], "asset_type string")
    assert scope.scope_report(catalog, "asset_catalog").count() == 1


def test_conversions_join_the_performance_grain(spark):
    traffic = spark.createDataFrame([(1, 5), (2, 6)], "ad_group_id long, clicks long")
    converted = spark.createDataFrame([(1, 1.0), (1, 2.0), (9, 4.0)], "ad_group_id long, conversions double")
    joined = conversions.attach_conversions(traffic, converted, ["ad_group_id"])
    assert sorted((r.ad_group_id, r.clicks, r.conversions) for r in joined.collect()) == [(1, 5, 3.0), (2, 6, None)]
