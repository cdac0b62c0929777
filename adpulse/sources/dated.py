"""Dated tables that later loads restate, read without touching what they replaced.

A load writes its rows into folders of its own, ``<table>/load_id=<load>/<day>=<date>``,
and is then published by one record under ``load_records``, which may cover several
tables. Until that record is there, no reader sees any of it; once it is, all
tables change together. Readers look up, per day, the latest load that covered
it, and open only that load's folder of the day, so a day restated ninety times
costs as much to read as one loaded once. Nothing stored is ever overwritten.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adpulse.sources import storage
from adpulse.sources.landed import gathered

COPIES = "copies"
RECORDS = "load_records"
_LOADS = ("load_id string, loaded_on date, table string, first_day date, last_day date, rebuild boolean, schema string, "
          "days array<struct<day: date, rows_read: long, rows_stored: long>>")


def with_copies(rows: DataFrame) -> DataFrame:
    """Each distinct row once, with the number of times it was delivered as ``copies``.

    NULLs equal NULLs. Copies are counted inside each task first, so one shuffle of
    distinct rows gives both what to store and how much was read. Where there are too
    many rows for that they are shuffled first.
    """
    return gathered(rows, rows.columns).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(COPIES))


class DatedTables:
    """Tables under one root folder that are published together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def publish(self, tables: Mapping[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]], day: str = "day", loaded_on: _dt.date | None = None,
                first_day: _dt.date | None = None, last_day: _dt.date | None = None, rebuild: bool = False, by_day: Collection[str] = ()) -> str:
        """Store rows of each table as one load and publish it; returns the load id.

        The load replaces the days from ``first_day`` to ``last_day``, those without
        rows included, or else the days that its rows have. With ``rebuild`` earlier
        loads no longer count. Rows need a day. A ``copies`` column counts deliveries.
        A table may be a function of those before it, which it gets as stored. Tables named
        in ``by_day`` have the rows of a day in few partitions already and are not shuffled again.
        """
        if RECORDS in tables:
            raise ValueError(f"{RECORDS} is the folder of the loads themselves; name the table otherwise")
        load, records, written = storage.new_load_id(), [], {}
        for name, rows in tables.items():
            if callable(rows):
                rows = rows(written)
            path = f"{self.root}/{name}/load_id={load}"
            storage.write_report(rows, path, day, rebalance=name not in by_day)
            stored = written[name] = self.spark.read.schema(rows.schema).parquet(path)
            read = F.sum(COPIES) if COPIES in rows.columns else F.count(F.lit(1))
            counts = stored.groupBy(day).agg(read, F.count(F.lit(1))).collect()
            records.append((load, loaded_on, name, first_day, last_day, rebuild, rows.schema.json(), [tuple(r) for r in counts]))
        storage.append_rows(self.spark.createDataFrame(records, _LOADS).coalesce(1), f"{self.root}/{RECORDS}")
        return load

    def _records(self, name: str) -> DataFrame | None:
        records = storage.read_if_present(self.spark, f"{self.root}/{RECORDS}", _LOADS)
        if records is None:
            return None
        every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        since = F.max(F.when(F.col("rebuild"), F.col("load_id"))).over(every)
        return (records.where(F.col("table") == name).withColumn("since", since)
                .where("since is null or load_id >= since").drop("since"))

    def manifest(self, name: str, start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
        """The days a table holds: `day`, the `load_id` they come from, `rows_read` and `rows_stored`."""
        records = self._records(name)
        if records is None:
            return self.spark.createDataFrame([], "day date, load_id string, rows_read long, rows_stored long")
        own_days = F.transform("days", lambda d: d["day"])
        covered = records.select("load_id", "loaded_on", F.explode(F.coalesce(F.sequence("first_day", "last_day"), own_days)).alias("day"))
        latest = covered.groupBy("day").agg(F.max(F.struct("loaded_on", "load_id"))["load_id"].alias("load_id"))
        held = records.select("load_id", F.inline("days")).join(latest, ["day", "load_id"])
        if start is not None:
            held = held.where(F.col("day") >= F.lit(start))
        if end is not None:
            held = held.where(F.col("day") <= F.lit(end))
        return held.select("day", "load_id", "rows_read", "rows_stored")

    def schema(self, name: str) -> StructType | None:
        """Columns of the table's latest load; None if it has none."""
        records = self._records(name)
        newest = None if records is None else records.agg(F.max_by("schema", "load_id")).first()[0]
        return None if newest is None else StructType.fromJson(json.loads(newest))

    def read(self, name: str, day: str = "day", start: _dt.date | None = None, end: _dt.date | None = None,
             schema: StructType | None = None) -> DataFrame:
        """Each day from the latest load that covered it; only one small record per day passes the driver."""
        schema = schema or self.schema(name)
        if schema is None:
            raise ValueError(f"no load of {name} under {self.root}")
        paths = [f"{self.root}/{name}/load_id={r['load_id']}/{day}={r['day']}" for r in self.manifest(name, start, end).collect()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*sorted(paths))
        return rows.select(*schema.fieldNames())
