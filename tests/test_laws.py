"""Laws the reports must keep on the real test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from adpulse.jobs import assets, campaigns, daily
from adpulse.jobs.run import Run


def totals(df, cols):
    return df.agg(*[F.sum(c).alias(c) for c in cols]).first()


def test_context_keeps_rows_and_totals(spark, sf001):
    run = Run.open(spark, sf001)
    fact = run.table("ad_group_stats")
    enriched = daily.enrich_campaign_context(spark, sf001)
    assert enriched.count() == fact.count()
    cols = ["clicks", "impressions", "cost"]
    assert totals(enriched, cols) == totals(fact, cols)
    assert enriched.filter(F.col("geos").isNull() | F.col("languages").isNull()).count() == 0


def test_conversion_split_keeps_window_totals(spark, sf001):
    run = Run.open(spark, sf001)
    split = daily.ad_group_conversion_split(spark, sf001)
    cols = ["conversions", "all_conversions", "all_conversions_value"]
    got, want = totals(split, cols), totals(run.facts("conversion_lag_stats"), cols)
    for c in cols:
        assert abs(got[c] - want[c]) < 1e-6 * max(1.0, abs(want[c]))


def test_placement_counts_add_up(spark, sf001):
    grouping = assets.performance_grouping_history(spark, sf001)
    flat = assets.flatten_ad_assets(spark, sf001)
    distinct = flat.select("day", "ad_group_id", "asset_id", "field_type").distinct().count()
    assert grouping.agg(F.sum("n")).first()[0] == distinct


def test_change_history_with_assets_keeps_rows(spark, sf001):
    base = campaigns.change_history(spark, sf001)
    extended = campaigns.change_history_with_assets(spark, sf001)
    assert extended.count() == base.count()
    assert extended.filter(F.col("text_changes").isNull()).count() == 0


def test_flags_take_more_than_one_value(spark, sf001):
    history = campaigns.change_history(spark, sf001)
    for flag in ("is_budget_limited", "is_budget_underspend", "budget_changes"):
        assert history.select(flag).distinct().count() == 2, flag


def test_lag_adjustment_beats_raw_counts_on_held_out_days(spark, sf001):
    backtest = daily.lag_adjustment_backtest(spark, sf001)
    errors = backtest.agg(F.sum(F.abs("observed_error")).alias("raw"), F.sum(F.abs("estimate_error")).alias("est"),
                          F.sum("actual").alias("actual")).first()
    assert errors.actual > 0
    assert errors.est < 0.75 * errors.raw
    assert backtest.filter(F.col("observed") > F.col("actual") + 1e-9).count() == 0
