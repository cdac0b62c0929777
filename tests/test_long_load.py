"""The first long load of a report's history gives the rows of the report itself."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adpulse.functions.labels import LAG_BUCKET_BOUNDS
from adpulse.jobs import history
from adpulse.jobs import run as run_module
from adpulse.operators import conversions as conv
from adpulse.sources.landed import Landed, distinct_rows, run_day


def rounded(df, columns):
    types = dict(df.dtypes)
    return df.select(*[F.round(c, 6).alias(c) if types[c] == "double" else c for c in columns])


def test_long_load_drops_repeated_conversions_once(spark, odd, monkeypatch):
    """Lag curve and report read the same stored conversions, with the result of a run that drops repeats for each."""
    seen = []
    monkeypatch.setattr(run_module, "distinct_rows", lambda df, *args: seen.append(df.columns) or distinct_rows(df, *args))
    loaded = history.initial_history_load(spark, odd)
    assert seen and not [columns for columns in seen if "conversion_lag" in columns]
    landed = Landed(spark, odd)
    first = landed.raw("ad_group_stats").agg(F.min("date")).first()[0]
    day = run_day(landed)
    plain = history.report_rows(spark, odd, day, first, day - dt.timedelta(days=1))
    assert len([columns for columns in seen if "conversion_lag" in columns]) == 2
    a, b = rounded(loaded, plain.columns), rounded(plain, plain.columns)
    assert a.count() > 0 and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_long_load_joins_only_open_days_with_the_lag_curve(spark, sf0001, monkeypatch):
    joined, adjusted = [], conv.lag_adjusted_rows
    monkeypatch.setattr(conv, "lag_adjusted_rows", lambda rows, *args: joined.append(rows.agg(F.min("date")).first()[0]) or adjusted(rows, *args))
    loaded = history.initial_history_load(spark, sf0001)
    open_since = run_day(Landed(spark, sf0001)) - dt.timedelta(days=conv.OPEN_DAYS)
    assert len(joined) == 1 and joined[0] >= open_since > loaded.agg(F.min("date")).first()[0]


def test_settled_days_sum_as_with_a_curve(spark):
    """Rows are made up for the test: no category, no conversions, no ad group, repeated rows."""
    assert max(LAG_BUCKET_BOUNDS.values()) == conv.OPEN_DAYS
    day, as_of = dt.date(2026, 1, 1), dt.date(2026, 1, 1) + dt.timedelta(days=conv.OPEN_DAYS + 1)
    rows = spark.createDataFrame(
        [(day, 1, "SEARCH", 7, "DOWNLOAD", 2.5), (day, 1, "SEARCH", 7, "DOWNLOAD", 2.5), (day, 1, "SEARCH", 8, "PURCHASE", 1.5),
         (day, 1, "SEARCH", 8, None, 4.0), (day, 2, None, 7, "DOWNLOAD", None), (day, None, "SEARCH", 7, None, 1.0)],
        "date date, ad_group_id long, network string, conversion_id long, conversion_category string, conversions double")
    curve = spark.createDataFrame([("SEARCH", 7, conv.OPEN_DAYS, 0.5)], "network string, conversion_id long, lag_day int, lag_adjustment double")
    plain, settled = (conv.lag_adjusted_conversions(rows, shares, as_of) for shares in (curve, None))
    assert plain.columns == settled.columns and plain.count() == 3
    assert plain.exceptAll(settled).isEmpty() and settled.exceptAll(plain).isEmpty()
