"""Intermediate tables in storage that every executor can read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from adpulse.sources.storage import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder in the session's shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from files: a lost executor costs only its own
    tasks, and the plan before the table is not run again.
    """
    path = new_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
