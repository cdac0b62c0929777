"""Tables that later loads restate: what readers see, what they open, and what an interrupted load leaves."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpulse.jobs import assets, extracts
from adpulse.sources.dated import DatedTables, with_copies
from adpulse.sources.landed import Landed


def may(n):
    return dt.date(2024, 5, n)


def report(spark, first, last, value):
    days = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    return spark.createDataFrame([(d, value) for d in days], "date date, clicks long")


def test_tables_change_together_or_not_at_all(spark, tmp_path):
    store = DatedTables(spark, str(tmp_path / "s"))
    one, two = report(spark, may(1), may(2), 1), report(spark, may(1), may(2), 2)
    store.publish({"a": one, "b": one}, "date", may(3), may(1), may(2))
    # Made up for the test: the second table fails after the first is written.
    broken = two.withColumn("clicks", F.raise_error(F.lit("broken off")).cast("long"))
    with pytest.raises(Exception, match="broken off"):
        store.publish({"a": two, "b": broken}, "date", may(3), may(1), may(2))
    for name in "ab":
        assert {r.clicks for r in store.read(name, "date").collect()} == {1}
    store.publish({"a": two.where("false"), "b": two}, "date", may(3), may(2), may(2))
    assert {(r.date, r.clicks) for r in store.read("a", "date").collect()} == {(may(1), 1)}
    assert {(r.date, r.clicks) for r in store.read("b", "date").collect()} == {(may(1), 1), (may(2), 2)}


def test_copies_are_counted_and_stored_once(spark):
    rows = spark.createDataFrame([(may(1), None, 1.0)] * 3 + [(may(1), "x", None)], "date date, a string, b double")
    assert {(r.a, r.b, r.copies) for r in with_copies(rows).collect()} == {(None, 1.0, 3), ("x", None, 1)}


def test_extracts_loaded_again_are_the_same(spark, sf0001, tmp_path):
    root = str(tmp_path / "root")
    first = extracts.load_report_extracts(spark, sf0001, "2026-08-01", "2026-08-31", history_root=root)
    manifest = sorted(map(tuple, first.collect()))
    extracts.load_report_extracts(spark, sf0001, "2026-07-30", "2026-08-02", history_root=root)
    again = extracts.load_report_extracts(spark, sf0001, "2026-08-01", "2026-08-31", history_root=root)
    assert sorted(map(tuple, again.collect())) == manifest
    for name in extracts.EXTRACTS[:4]:
        stored = extracts.stored_extract(spark, root, name)
        landed = Landed(spark, sf0001).raw(name).filter("date between '2026-07-30' and '2026-08-31'").distinct()
        assert stored.exceptAll(landed).count() == 0 and landed.exceptAll(stored).count() == 0
    assert extracts.stored_extract(spark, root, "ad_group_stats", may(1), may(2)).count() == 0


def test_creative_state_replaces_its_day_in_all_series(spark, sf0001, tmp_path):
    root = str(tmp_path / "root")
    counts = []
    for as_of in ("2026-09-16", "2026-09-17", "2026-09-17"):
        assets.snapshot_creative_state(spark, sf0001, as_of, root)
        store = DatedTables(spark, f"{root}/creative_state")
        counts.append([[r["count"] for r in store.read(name).groupBy("day").count().orderBy("day").collect()]
                       for name in assets.CREATIVE_SERIES])
    assert counts[1] == counts[2] and all(len(days) == 2 for days in counts[2])
    assert [days[:1] for days in counts[2]] == counts[0]
