"""Row scope of each extract: the rows a report is allowed to see.

Landed extracts can hold more than the reports use (other campaign types,
disabled entries, other stores). Scoping is a plain filter or semi join, so
Catalyst pushes the date bounds into the scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Asset types the asset reports describe.
ASSET_TYPES = ["TEXT", "IMAGE", "YOUTUBE_VIDEO", "MEDIA_BUNDLE", "APP_DEEP_LINK"]


def in_dates(df: DataFrame, start: _dt.date | None, end: _dt.date | None, day: str = "date") -> DataFrame:
    if start is not None:
        df = df.filter(F.col(day) >= F.lit(start))
    if end is not None:
        df = df.filter(F.col(day) <= F.lit(end))
    return df


def app_campaign_rows(df: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of campaigns that are app campaigns (have an app campaign state)."""
    return df.join(current.select("campaign_id"), "campaign_id", "left_semi")


def ios_rows(df: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of campaigns promoting an App Store app."""
    ios = current.filter(F.col("app_store") == "APPLE_APP_STORE").select("campaign_id")
    return df.join(ios, "campaign_id", "left_semi")


def scope_report(df: DataFrame, table: str, start: _dt.date | None = None, end: _dt.date | None = None,
                 current: DataFrame | None = None) -> DataFrame:
    """Apply an extract's scope: date window, and per table the campaign, store or type rules."""
    day = {"campaign_snapshots": "day", "ad_snapshots": "day"}.get(table, "date")
    out = in_dates(df, start, end, day) if day in df.columns else df
    if table == "skan_postbacks" and current is not None:
        out = ios_rows(out, current)
    elif table in ("asset_stats",) and current is not None:
        out = app_campaign_rows(out, current)
    elif table == "asset_catalog":
        out = out.filter(F.col("asset_type").isin(ASSET_TYPES))
    elif table == "ad_group_mapping" and current is not None:
        out = app_campaign_rows(out, current)
    return out
