"""Typed access to a folder of landed extracts.

A daily extract lands one table per report as Parquet (or CSV/JSON) under one
folder. ``Landed`` reads each with its declared schema and offers the two views
every report needs:

* ``raw(name)``: the table as landed, projected and pushed down by Catalyst;
* ``table(name)``: the table with verbatim re-deliveries removed. Facts may
  arrive twice, and a repeat must count once. Rows are dealt out by their
  values first and compared after that, as nearly all are distinct: a task
  holds one shuffle partition of them, not all that its part of a file unpacks
  to. The following grouped sums aggregate before their shuffle, so it carries
  partial sums, not rows.
"""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.sources.extracts import read_export

# Rows that a task takes of a shuffle. Up to 200 partitions Spark writes rows straight to
# files; beyond that it holds them first, so partitions then grow to four times as many rows
# before there are more of them.
ROWS_PER_PARTITION = 500_000
DIRECT_PARTITIONS = 200


class Landed:
    """Reader over one folder of landed extract tables."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        suffixed = f"{self.root}/{name}.{self.fmt}"
        if "://" in self.root or os.path.exists(suffixed):
            return suffixed
        return f"{self.root}/{name}"

    def raw(self, name: str) -> DataFrame:
        return read_export(self.spark, name, self.path(name), self.fmt)

    def table(self, name: str) -> DataFrame:
        return distinct_rows(self.raw(name))

    def stream_path(self, name: str) -> str:
        """A path the file stream source accepts: the table's folder, or a glob for one file."""
        path = self.path(name)
        if os.path.isfile(path):
            return path[:-1] + "[" + path[-1] + "]"
        return path


def partitions_of(rows: int) -> int:
    """Shuffle partitions that so many rows need."""
    needed = math.ceil(rows / ROWS_PER_PARTITION)
    if needed > DIRECT_PARTITIONS:
        needed = max(DIRECT_PARTITIONS, math.ceil(needed / 4))
    return max(needed, 1)


def needed_partitions(spark: SparkSession, rows: int) -> int | None:
    """Shuffle partitions that so many rows need; None where the session's own number is enough."""
    needed = partitions_of(rows)
    return needed if needed > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def dealt_out(df: DataFrame, columns: Sequence[str], many: Sequence[str] = (), rows: int | None = None) -> DataFrame:
    """Rows shuffled by ``columns`` into the session's partitions.

    More rows than those can take are shuffled into as many partitions as they
    need, by the columns ``many`` if given: what groups or joins by these and others
    afterwards needs no further shuffle. ``rows`` is their number where it is known.
    """
    needed = needed_partitions(df.sparkSession, df.count() if rows is None else rows)
    return df.repartition(*columns) if needed is None else df.repartition(needed, *(many or columns))


def gathered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Few rows as they are; more than the session's partitions can take shuffled by ``columns`` into enough of them."""
    needed = needed_partitions(df.sparkSession, df.count())
    return df if needed is None else df.repartition(needed, *columns)


def distinct_rows(df: DataFrame, many: Sequence[str] = (), rows: int | None = None) -> DataFrame:
    """Drop verbatim repeats, holding one shuffle partition of rows at a time; ``many`` and ``rows`` as in `dealt_out`."""
    return dealt_out(df, sorted(df.columns), many, rows).dropDuplicates()


def run_day(landed: Landed) -> _dt.date:
    """The day a daily run is for: the day after the newest landed traffic date.

    A run on day D loads data up to D - 1, so the newest traffic date fixes D.
    """
    newest = landed.raw("ad_group_stats").agg(F.max("date").alias("d")).first()["d"]
    if newest is None:
        raise ValueError(f"no traffic rows under {landed.root}; pass as_of explicitly")
    return newest + _dt.timedelta(days=1)


def resolve_day(value: _dt.date | str | None, landed: Landed | None = None) -> _dt.date:
    if value is None:
        if landed is None:
            raise ValueError("a run day is required")
        return run_day(landed)
    if isinstance(value, str):
        return _dt.date.fromisoformat(value)
    return value
