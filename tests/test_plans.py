"""Plan shape: native expressions only, no cartesian products, filters at the scan."""

from __future__ import annotations

import pytest

from adpulse.jobs import assets, campaigns, daily
from adpulse.jobs.run import Run, days
from adpulse.operators import assets as ads
from adpulse.sources import dated, landed

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    daily.custom_conversion_columns, daily.conversion_lag_performance, daily.enrich_campaign_context,
    campaigns.restore_bid_budget_history, campaigns.current_bids_budgets, campaigns.dramatic_changes,
    assets.asset_cohorts, assets.asset_cohort_columns, assets.asset_changes, assets.asset_description,
    assets.compat_hygiene, assets.compat_assets, campaigns.compat_change_history,
])
def test_no_python_or_cartesian_products(spark, sf001, job):
    plan = executed(job(spark, sf001))
    assert not [k for k in FORBIDDEN if k in plan]


def test_rows_are_dealt_out_before_repeats_are_dropped(spark, sf001):
    """No task gathers the distinct rows of a whole file split, which unpack to many times its size."""
    run = Run.open(spark, sf001)
    for rows in (run.table("conversion_lag_stats"), ads.ad_snapshot_rows(run.landed.raw("ad_snapshots"))):
        plan = executed(rows)
        assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]


def test_policy_states_are_dealt_out_before_repeats_are_dropped(spark, sf001):
    run = Run.open(spark, sf001)
    plan = executed(ads.approval_statuses(run.landed.raw("ad_snapshots"), run.landed.raw("asset_catalog")))
    flat = plan[:plan.index("Generate inline")]
    assert "Aggregate" not in flat[flat.rindex("Exchange"):]


def test_rows_by_id_and_day_are_not_broadcast(spark, sf001):
    """However small their files are, tables that grow with ids and days stay off the driver."""
    run = Run.open(spark, sf001)
    snapshots = run.landed.raw("ad_snapshots")
    plan = executed(ads.holding_changes(ads.asset_holdings(snapshots), ads.snapshot_days(snapshots)))
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
    joins = [line for line in executed(campaigns.history_frame(run)).split("\n") if "HashJoin [campaign_id#" in line]
    assert joins and not [line for line in joins if "date#" in line]


def test_a_run_of_many_reports_shuffles_what_they_share_once(spark, sf001):
    run = Run.open(spark, sf001)
    plain = run.facts("conversion_lag_stats")
    run.stage_dimensions = True
    run.stage_facts(run.start, run.end)
    staged = run.facts("conversion_lag_stats")
    assert "Exchange" not in executed(staged) and "Exchange" not in executed(assets._ads(run))
    assert staged.exceptAll(plain).isEmpty() and plain.exceptAll(staged).isEmpty()
    earlier = run.facts("conversion_lag_stats", run.start - days(1), run.end)
    assert earlier.count() > staged.count()


@pytest.fixture
def many_rows(monkeypatch):
    """The test tables count as many rows: a partition takes few."""
    monkeypatch.setattr(landed, "ROWS_PER_PARTITION", 100)


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_partitions_grow_with_the_rows(spark):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert landed.needed_partitions(spark, usual * landed.ROWS_PER_PARTITION) is None
    counts = [landed.needed_partitions(spark, n * landed.ROWS_PER_PARTITION) for n in (usual + 1, 200, 800, 4000)]
    assert counts == [usual + 1, 200, 200, 1000]


def test_policy_states_of_many_ads_take_more_partitions(spark, sf0001, request):
    run = Run.open(spark, sf0001)
    few = ads.approval_statuses(assets._ads(run), run.landed.raw("asset_catalog")).localCheckpoint()
    request.getfixturevalue("many_rows")
    many = ads.approval_statuses(assets._ads(run), run.landed.raw("asset_catalog"))
    plan = executed(many)
    assert plan.count("REPARTITION_BY_NUM") == 2 and same_rows(few, many)


def test_many_facts_are_grouped_where_repeats_are_dropped(spark, sf0001, many_rows):
    """One shuffle, into as many partitions as the rows need, serves both."""
    rows = Run.open(spark, sf0001).facts("conversion_lag_stats")
    split = daily.conv.ad_group_conversion_split(rows)
    assert executed(split).count("Exchange hashpartitioning") == 1
    assert rows.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_many_extract_rows_are_shuffled_before_copies_are_counted(spark, sf0001, many_rows):
    rows = landed.Landed(spark, sf0001).raw("conversion_lag_stats")
    plan = executed(dated.with_copies(rows))
    assert "REPARTITION_BY_NUM" in plan and "Aggregate" not in plan[plan.index("Exchange"):]
    assert same_rows(dated.with_copies(rows), rows.groupBy(*rows.columns).agg(daily.F.count("*").alias("copies")))


def test_changes_of_many_assets_keep_to_their_ad_group(spark, sf0001, request):
    few = assets.asset_change_history(spark, sf0001).localCheckpoint()
    request.getfixturevalue("many_rows")
    assert same_rows(few, assets.asset_change_history(spark, sf0001))
    snapshots = landed.Landed(spark, sf0001).raw("ad_snapshots")
    assert executed(ads.asset_holdings(snapshots)).count("Exchange") == 1
