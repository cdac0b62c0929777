"""Sources and sinks: typed reads in every format, and snapshot series writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from adpulse.sources.extracts import flatten_report, id_from_resource, read_export
from adpulse.sources.landed import Landed


def test_csv_export_reads_like_parquet(spark, sf001, tmp_path):
    parquet = Landed(spark, sf001).raw("campaign_snapshots")
    lists = ["target_conversions", "geo_targets", "languages"]
    flat = parquet.select(*[F.array_join(c, "|").alias(c) if c in lists else F.col(c) for c in parquet.columns])
    flat.write.option("header", "true").csv(str(tmp_path / "campaign_snapshots"))
    back = read_export(spark, "campaign_snapshots", str(tmp_path / "campaign_snapshots"), "csv")
    assert back.schema == parquet.schema
    empty_as_null = parquet.select(*[F.when(F.size(c) > 0, F.col(c)).alias(c) if c in lists else F.col(c)
                                     for c in parquet.columns])
    assert back.exceptAll(empty_as_null).count() == 0 and empty_as_null.exceptAll(back).count() == 0


def test_json_export_keeps_nested_records(spark, sf001, tmp_path):
    ads = Landed(spark, sf001).raw("ad_snapshots")
    ads.write.json(str(tmp_path / "ads"))
    back = read_export(spark, "ad_snapshots", str(tmp_path / "ads"), "json")
    assert back.exceptAll(ads).count() == 0


def test_flatten_report_paths_and_ids(spark):
    # Made-up nested record for the test.
    df = spark.createDataFrame([((("customers/1/conversionActions/77",), [(5,), (6,)]),)],
                               "r struct<action struct<resource string>, assets array<struct<asset_id long>>>")
    flat = flatten_report(df, {"conversion_id": id_from_resource(F.col("r.action.resource")),
                               "asset_ids": "r.assets.asset_id"}).first()
    assert flat.conversion_id == "77" and flat.asset_ids == [5, 6]
