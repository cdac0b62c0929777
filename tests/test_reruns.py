"""Runs that share one root: what an earlier run stored counts for the next one."""

from __future__ import annotations

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from adpulse.operators import assets as asset_ops
from adpulse.sources import storage

DAY = dt.date(2024, 1, 2)


def test_unreadable_series_is_an_error(spark, tmp_path):
    path = tmp_path / "series"
    assert storage.read_if_present(spark, str(path)) is None
    path.mkdir()
    # Made up for the test: a file that is no Parquet.
    (path / "part-0.parquet").write_bytes(b"not a table at all")
    with pytest.raises((Py4JJavaError, PySparkException)):
        storage.read_if_present(spark, str(path))


def test_placement_status_on_the_latest_day(spark):
    flat = spark.createDataFrame(
        [(1, 5, "HEADLINE", DAY, True, "GOOD"), (1, 5, "HEADLINE", DAY, False, None), (1, 6, "HEADLINE", DAY - dt.timedelta(1), True, "BEST"),
         (1, 7, "HEADLINE", DAY, None, "LOW")],
        "ad_group_id long, asset_id long, field_type string, day date, enabled boolean, performance_label string")
    got = {r.asset_id: (r.performance_label, r.asset_status) for r in asset_ops.placement_status(flat).collect()}
    assert got == {5: ("GOOD", "ENABLED"), 6: (None, "DELETED"), 7: ("LOW", "DELETED")}
