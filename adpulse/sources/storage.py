"""Where reports, snapshots and histories are written, and how.

Two kinds of storage, and one rule: **a run never removes what an earlier run
wrote.**

* *Run tables* (reports, the fitted curve, staged intermediates) go to a fresh
  folder of the run: ``<root>/runs/<run id>/<name>``. Replacing one inside the
  same run is allowed; no other run writes there.
* *Series* that live across runs (report histories, snapshot series, streamed
  tables) only grow; ``sources.dated`` and ``sources.series`` store them.

``root`` defaults to a fresh folder inside the cluster's shared checkpoint
directory (``spark.checkpoint.dir``), so executors on any node read what another
node wrote and a lost executor's work is recomputed from durable files.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

LOAD_ID = "load_id"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, read from the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return configured.rstrip("/")


def new_load_id() -> str:
    """A write id that sorts by write time and is unique across writers."""
    return f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """A root folder holding this run's tables and the series shared by all runs."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        # Later runs find what this one leaves only under a root that the caller names.
        self.lasting = root is not None
        if root is None:
            root = f"{shared_dir(spark)}/adpulse-warehouse/{uuid.uuid4().hex}"
        self.root = root.rstrip("/")
        self.run_id = new_load_id()

    def path(self, name: str) -> str:
        """A table of this run."""
        return f"{self.root}/runs/{self.run_id}/{name}"

    def series_path(self, name: str) -> str:
        """A series shared by every run under this root (append-only)."""
        return f"{self.root}/{name}"

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(name))
        return df.select(*schema.fieldNames()) if schema is not None else df

    def write(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Write this run's table ``name`` and return the stored copy, columns in order."""
        write_report(df, self.path(name), partition_by)
        return self.read(name, df.schema)

    def cut(self, df: DataFrame, name: str) -> DataFrame:
        """Materialise an intermediate result and continue from the stored copy.

        Cuts lineage at a durable, shared location, so a lost executor does not
        force a recomputation of everything upstream.
        """
        df.write.mode("overwrite").parquet(self.path(f"_stage/{name}"))
        return self.spark.read.parquet(self.path(f"_stage/{name}"))


def by_partition(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Group rows of one partition value into few tasks before a partitioned write.

    Without this every task writes a small file into every day folder. The
    rebalance hint lets adaptive execution split a day that is too large for
    one task and merge days that are small, so file sizes stay even.
    """
    return df.hint("rebalance", partition_by) if partition_by else df


def write_report(df: DataFrame, path: str, partition_by: str | None = None, rebalance: bool = True) -> None:
    """Write a table of the current run; partitioned reports get one folder per day."""
    writer = (by_partition(df, partition_by) if rebalance else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def append_rows(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    writer = by_partition(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def with_load_id(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(LOAD_ID, StringType())])


def read_if_present(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``; None when there is no such path. Any other failure is raised."""
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
