"""Daily runs that go on from what the run before stored equal a computation from all rows."""

from __future__ import annotations

import datetime as dt

from adpulse.functions.labels import LAG_BUCKET_BOUNDS
from adpulse.jobs import assets, daily
from tests.test_creatives import ads, slot

MAPPING = [(1, 10), (2, 10), (3, 20), (4, None)]


def may(n):
    return dt.date(2024, 5, n)


def land(spark, folder, rows):
    """Tables made up for the test: ad snapshots and the campaigns of their ad groups."""
    ads(spark, *rows).write.parquet(f"{folder}/ad_snapshots.parquet")
    spark.createDataFrame(MAPPING, "ad_group_id long, campaign_id long").write.parquet(f"{folder}/ad_group_mapping.parquet")
    return str(folder)


SNAPSHOTS = [
    (1, 1, may(1), "APPROVED", [slot(100), slot(101)]),
    (1, 1, may(2), "APPROVED", [slot(100), slot(102)]),
    (5, 1, may(2), "APPROVED", [slot(102)]),
    (1, 1, may(4), "APPROVED", None),  # holds nothing, then something again
    (1, 1, may(6), "APPROVED", [slot(102)]),
    (2, 2, may(1), "APPROVED", [slot(7, "YOUTUBE_VIDEO")]),
    (2, 2, may(6), "APPROVED", [slot(8, "YOUTUBE_VIDEO")]),  # five days without a snapshot
    (3, 3, may(5), "APPROVED", [slot(1, "MARKETING_IMAGE")]),
    (3, 3, may(5), "APPROVED", [slot(1, "MARKETING_IMAGE")]),  # an exact copy
    (4, 4, may(5), "APPROVED", [slot(1)])]


def rows_of(frame):
    return sorted(map(tuple, frame.collect()))


def test_asset_changes_go_on_from_the_last_holdings(spark, tmp_path):
    root, everything = str(tmp_path / "root"), land(spark, tmp_path / "all", SNAPSHOTS)
    expected = rows_of(assets.asset_changes(spark, everything))
    assert (10, may(6), 1, 0, 0, 2) in expected
    stored = may(1)
    for run_day in (may(3), may(4), may(6), may(7), may(7)):  # the last one is a rerun
        # Only snapshots since the run before are there to be read.
        new = [row for row in SNAPSHOTS if stored <= row[2] < run_day]
        tables = land(spark, tmp_path / f"{run_day}-{len(list(tmp_path.iterdir()))}", new)
        got = rows_of(assets.asset_change_history(spark, tables, run_day, history_root=root))
        assert got == [row for row in expected if row[1] < run_day]
        stored = run_day if run_day < may(7) else may(6)
    window = assets.asset_change_history(spark, everything, may(7), may(5), may(6), history_root=root)
    assert rows_of(window) == [row for row in expected if row[1] >= may(5)]


def test_late_snapshots_are_compared_anew(spark, tmp_path):
    root = str(tmp_path / "root")
    early = land(spark, tmp_path / "early", [row for row in SNAPSHOTS if row[2] != may(2)])
    for run_day in (may(2), may(5), may(7)):
        assets.asset_change_history(spark, early, run_day, history_root=root)
    everything = land(spark, tmp_path / "all", SNAPSHOTS)
    expected = rows_of(assets.asset_changes(spark, everything))
    assert rows_of(assets.asset_change_history(spark, everything, may(7), since=may(2), history_root=root)) == expected
    # Nothing is stored before the first day, so all days are read again.
    assert rows_of(assets.asset_change_history(spark, everything, may(7), since=may(1), history_root=root)) == expected


def test_asset_changes_without_snapshots(spark, tmp_path):
    root, empty = str(tmp_path / "root"), land(spark, tmp_path / "none", [])
    assert assets.asset_change_history(spark, empty, may(3), history_root=root).count() == 0
    everything = land(spark, tmp_path / "all", SNAPSHOTS)
    assert rows_of(assets.asset_change_history(spark, everything, may(7), history_root=root)) == rows_of(
        assets.asset_changes(spark, everything))


def test_lag_curve_from_kept_days_equals_a_full_fit(spark, tmp_path):
    root, first = str(tmp_path / "root"), dt.date(2024, 1, 1)
    # Made up for the test: each day's conversions arrive over ninety days, with a mix that changes by day.
    bounds = {code: int(bound) for code, bound in LAG_BUCKET_BOUNDS.items()}
    rows = [(first + dt.timedelta(n), "SEARCH", str(n % 2), code, float(1 + (n * bound) % 7))
            for n in range(0, 200, 3) for code, bound in bounds.items()]
    schema = "date date, network string, conversion_id string, conversion_lag string, all_conversions double"

    def landed(run_day, since, name):
        known = [r for r in rows if since <= r[0] and r[0] + dt.timedelta(bounds[r[3]]) <= run_day]
        spark.createDataFrame(known, schema).write.parquet(f"{tmp_path}/{name}/conversion_lag_stats.parquet")
        return f"{tmp_path}/{name}"

    settled = first
    for n in (185, 186, 187, 191, 190):  # a gap of three runs, then an earlier day again
        run_day = first + dt.timedelta(n)
        full = daily.conversion_lag_curve(spark, landed(run_day, first, f"full-{n}"), run_day)
        kept = daily.conversion_lag_curve(spark, landed(run_day, settled, f"new-{n}"), run_day, root)
        expected = {tuple(r)[:3]: r.lag_adjustment for r in full.collect()}
        got = {tuple(r)[:3]: r.lag_adjustment for r in kept.collect()}
        assert expected and got.keys() == expected.keys()
        assert all(abs(got[key] - expected[key]) < 1e-9 for key in got)
        settled = min(run_day, first + dt.timedelta(190)) - dt.timedelta(90)
