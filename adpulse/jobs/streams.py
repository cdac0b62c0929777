"""Streaming jobs over landed extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.sources.landed import Landed
from adpulse.sources.storage import Warehouse
from adpulse.streaming import upserts


def stream_latest_asset_loads(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Current asset table maintained from the asset-load stream (table and checkpoint under ``root``)."""
    warehouse = Warehouse(spark, root)
    source = Landed(spark, tables_dir).stream_path("asset_stats")
    return upserts.stream_latest_asset_loads(spark, source, warehouse.series_path("latest_asset_rows"),
                                             warehouse.series_path("_checkpoints/latest_asset_rows"))


def stream_network_traffic(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Daily traffic and conversion totals maintained from both extract streams."""
    warehouse = Warehouse(spark, root)
    landed = Landed(spark, tables_dir)
    return upserts.stream_network_traffic(spark, landed.stream_path("ad_group_stats"),
                                          landed.stream_path("conversion_lag_stats"),
                                          warehouse.series_path("network_traffic"),
                                          warehouse.series_path("_checkpoints/network_traffic"))
