"""Hand-worked cases for the operators, on small rows made up for each test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.operators import bids, conversions

D = dt.date


def approx(values, expected, tol=1e-9):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        assert (v is None and e is None) or abs(v - e) <= tol, (values, expected)


def histogram(spark, rows):
    return spark.createDataFrame(
        [("SEARCH", "1", b, float(c)) for b, c in rows], "network string, conversion_id string, lag_number int, all_conversions double")


def test_curve_interpolates_inside_wide_buckets(spark):
    curve = conversions.conversion_lag_curve(histogram(spark, [(1, 50), (2, 20), (5, 30)]))
    got = [r.lag_adjustment for r in curve.orderBy("lag_day").collect()]
    approx(got, [0.5, 0.7, 0.8, 0.9, 1.0])


def test_curve_starts_at_day_zero(spark):
    curve = conversions.conversion_lag_curve(histogram(spark, [(3, 9)]))
    approx([r.lag_adjustment for r in curve.orderBy("lag_day").collect()], [1 / 3, 2 / 3, 1.0])


def test_curve_drops_groups_without_conversions(spark):
    assert conversions.conversion_lag_curve(histogram(spark, [(1, 0), (2, 0)])).count() == 0


def test_curve_never_falls_and_ends_at_one(spark, sf001):
    from adpulse.jobs.daily import fitted_curve
    from adpulse.jobs.run import Run
    curve = fitted_curve(Run.open(spark, sf001), store=False)
    from pyspark.sql import Window
    w = Window.partitionBy("network", "conversion_id").orderBy("lag_day")
    checked = curve.select("*", F.lag("lag_adjustment").over(w).alias("prev"),
                           F.max("lag_day").over(w.rowsBetween(Window.unboundedPreceding,
                                                               Window.unboundedFollowing)).alias("last"))
    assert checked.filter(F.col("prev") > F.col("lag_adjustment") + 1e-12).count() == 0
    ends = checked.filter(F.col("lag_day") == F.col("last")).select("lag_adjustment").collect()
    approx([r[0] for r in ends], [1.0] * len(ends))


def test_lag_adjustment_divides_and_rounds_per_row(spark):
    as_of = D(2024, 1, 10)
    curve = conversions.conversion_lag_curve(histogram(spark, [(1, 50), (2, 20), (5, 30)]))
    rows = spark.createDataFrame([
        (as_of - dt.timedelta(days=1), 7, "SEARCH", "1", "DOWNLOAD", 10.0),
        (as_of - dt.timedelta(days=2), 7, "SEARCH", "1", "DOWNLOAD", 10.0),
        (as_of - dt.timedelta(days=6), 7, "SEARCH", "1", "DOWNLOAD", 2.5),
    ], "date date, ad_group_id long, network string, conversion_id string, conversion_category string, conversions double")
    got = conversions.lag_adjusted_conversions(rows, curve, as_of).orderBy(F.desc("date")).collect()
    assert [r.installs_adjusted for r in got] == [20.0, 14.0, 2.5]
    assert [r.inapps for r in got] == [0.0, 0.0, 0.0]


def snapshots(spark, day, lags, as_of):
    rows = [(as_of, day, lag, 1, 2, "HEADLINE", "SEARCH", float(v), 0.0, 0, 0.0) for lag, v in lags]
    return spark.createDataFrame(rows, "snapshot_day date, day_of_interaction date, lag int, ad_group_id long, "
                                 "asset_id long, field_type string, network string, installs double, inapps double, "
                                 "view_through_conversions long, conversions_value double")


def change_log(spark, rows):
    return spark.createDataFrame(rows, schemas.BID_CHANGES)


def current_state(spark, rows):
    return spark.createDataFrame(rows, "campaign_id long, budget_amount long, target_cpa long, target_roas double")


def test_bid_history_golden_frame(spark):
    log = change_log(spark, [(dt.datetime(2024, 1, 1, 10), 1, 10, 20, 20, 10, None, None)])
    now = current_state(spark, [(1, 20, 10, None), (2, 20, 10, None)])
    events = bids.daily_change_events(log)
    got = bids.restore_bid_budget_history(events, now, now.select("campaign_id"), D(2023, 12, 31), D(2024, 1, 2))
    table = {(r.campaign_id, r.day): (r.budget_amount, r.target_cpa, r.target_roas) for r in got.collect()}
    assert table[(1, D(2023, 12, 31))] == (10, 20, None)
    assert table[(1, D(2024, 1, 1))] == (20, 10, None)
    assert table[(1, D(2024, 1, 2))] == (20, 10, None)
    for day in (D(2023, 12, 31), D(2024, 1, 1), D(2024, 1, 2)):
        assert table[(2, day)] == (20, 10, None)


def test_two_changes_in_a_day(spark):
    log = change_log(spark, [
        (dt.datetime(2024, 1, 5, 17), 1, 20, 30, None, None, None, None),
        (dt.datetime(2024, 1, 5, 9), 1, 10, 20, None, None, None, None),
    ])
    events = bids.daily_change_events(log).collect()
    assert [(e.old_value, e.new_value) for e in events] == [(10.0, 30.0)]
    now = current_state(spark, [(1, 30, None, None)])
    got = bids.restore_bid_budget_history(bids.daily_change_events(log), now, now.select("campaign_id"),
                                          D(2024, 1, 4), D(2024, 1, 5)).orderBy("day").collect()
    assert [r.budget_amount for r in got] == [10, 30]
    assert [r.target_cpa for r in got] == [None, None]


def test_change_flags_compare_with_previous_row(spark):
    from pyspark.sql import Window
    df = spark.createDataFrame([(1, i, b) for i, b in enumerate([10, 10, 20, None, 20])],
                               "campaign_id long, date int, budget long")
    w = Window.partitionBy("campaign_id").orderBy("date")
    got = [r.f for r in df.select("date", bids.change_flag("budget", w).alias("f")).orderBy("date").collect()]
    assert got == [0, 0, 1, 1, 0]


def test_dramatic_changes_count_steps(spark):
    as_of = D(2024, 1, 10)
    rows = [(1, as_of - dt.timedelta(days=3 - i), b) for i, b in enumerate([100, 120, 150, 100])]
    df = spark.createDataFrame(rows, "campaign_id long, day date, budget_amount long").withColumn(
        "target_cpa", F.lit(None).cast("long")).withColumn("target_roas", F.lit(None).cast("double"))
    assert bids.dramatic_changes(df, as_of).first().dramatic_budget_changes == 2


def test_pacing_flags(spark):
    df = spark.createDataFrame([(c,) for c in [49, 50, 100, 101, 121]], "cost long")
    flags = df.select("cost", *bids.pacing_flags(F.col("cost"), F.lit(100), F.lit(None).cast("double"),
                                                 F.lit(None).cast("long"))).orderBy("cost").collect()
    got = [(r.is_budget_underspend, r.is_budget_limited, r.is_budget_overshooting) for r in flags]
    assert got == [(1, 0, 0), (0, 0, 0), (0, 0, 0), (0, 1, 0), (0, 1, 1)]


def lag_series(spark, days):
    rows = [(d, d - dt.timedelta(days=3), 3, 1, 2, "HEADLINE", "SEARCH", 1.0, 0.0, 0, 0.0) for d in days]
    return spark.createDataFrame(rows, "snapshot_day date, day_of_interaction date, lag int, ad_group_id long, "
                                 "asset_id long, field_type string, network string, installs double, "
                                 "inapps double, view_through_conversions long, conversions_value double")


def may(day):
    return D(2024, 5, day)


def report(spark, first, last):
    rows = [(first + dt.timedelta(days=i), 1, "SEARCH", 1.0) for i in range((last - first).days + 1)]
    return spark.createDataFrame(rows, "date date, ad_group_id long, network string, cost double")
