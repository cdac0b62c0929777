"""Taking in the landed extracts of a run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.jobs.run import Run
from adpulse.operators import dimensions as dims
from adpulse.operators.scope import scope_report
from adpulse.sources.dated import COPIES, DatedTables, with_copies
from adpulse.sources.storage import Warehouse

EXTRACTS = ("ad_group_stats", "conversion_lag_stats", "asset_stats", "asset_conversion_stats", "skan_postbacks")


def stored_extract(spark: SparkSession, history_root: str, name: str, start=None, end=None) -> DataFrame:
    """An extract as taken in so far: each distinct row of a day once, values as landed."""
    return DatedTables(spark, f"{history_root}/extracts").read(name, "date", start, end).drop(COPIES)


def load_report_extracts(spark: SparkSession, tables_dir: str, start=None, end=None, as_of=None,
                         history_root: str | None = None) -> DataFrame:
    """Store the rows in report scope of every extract by day, and return what was read and stored.

    In scope are rows dated ``start`` to ``end``; of the postbacks only those of App
    Store campaigns. Re-delivered rows are stored once. The range is replaced in all
    extracts at once and other days stay, so loading it again changes nothing. The
    manifest has one row per extract and date with rows in scope.
    """
    run = Run.open(spark, tables_dir, as_of, start, end, warehouse=Warehouse(spark, history_root))
    latest = dims.latest_campaign_state(run.landed.raw("campaign_snapshots"))
    scoped = {name: scope_report(run.landed.raw(name), name, run.start, run.end, latest if name == "skan_postbacks" else None)
              for name in EXTRACTS}
    store = DatedTables(spark, run.warehouse.series_path("extracts"))
    store.publish({name: with_copies(rows) for name, rows in scoped.items()}, "date", run.as_of, run.start, run.end)
    parts = [store.manifest(name, run.start, run.end).select(
        F.lit(name).alias("extract"), F.col("day").alias("date"), "rows_read", "rows_stored") for name in EXTRACTS]
    return reduce(DataFrame.unionByName, parts)
