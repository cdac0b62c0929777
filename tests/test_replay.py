"""Replaying daily runs with a missed day keeps each day once, from the latest run covering it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adpulse.jobs import history
from adpulse.sources.landed import Landed, run_day


def test_replay_with_a_missed_run(spark, sf001, tmp_path):
    last = run_day(Landed(spark, sf001))
    day = dt.timedelta(days=1)
    window = 10
    replayed = history.replay_daily_runs(spark, sf001, first_run=last - 3 * day, last_run=last,
                                         window_days=window, missing=[last - day],
                                         history_root=str(tmp_path / "h"))
    rows = replayed.groupBy("date", "ad_group_id", "network").count()
    assert rows.filter("count > 1").count() == 0
    loads = {r.date: r.loaded_on for r in replayed.select("date", "loaded_on").distinct().collect()}
    # The last run fetches from the stale load's first live day (one day before its own window).
    assert min(d for d, load in loads.items() if load == last) == last - (window + 1) * day
    assert loads[last - (window + 2) * day] == last - 2 * day
    assert loads[last - (window + 3) * day] == last - 3 * day
    assert max(loads) == last - day
    final = replayed.filter("is_final").agg(F.max("date")).first()[0]
    assert final == last - window * day
    fresh = history.report_rows(spark, sf001, last, last - (window + 1) * day, last - day)
    from_last = replayed.filter(F.col("loaded_on") == F.lit(last)).drop("loaded_on", "is_final")
    assert from_last.exceptAll(fresh).count() == 0 and fresh.exceptAll(from_last).count() == 0
