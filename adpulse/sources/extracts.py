"""Reading landed extracts in any format, and flattening nested reports.

Flat exports (CSV) join repeated fields with ``|`` and carry dates as
``yyyy-MM-dd`` text; Parquet and JSON keep lists as arrays. ``read_export``
reads every format with the table's declared schema: CSV list columns are read
as text and split once on read, dates and times are parsed by the declared
types, so every downstream operator sees the same typed columns. Tables with
nested records (ad snapshots) need a format that keeps them (Parquet, JSON).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from adpulse import schemas

LIST_SEPARATOR = "[|]"


def _flat_schema(schema: StructType) -> StructType:
    """The declared schema with list columns as text (how flat exports store them)."""
    return StructType([StructField(f.name, StringType() if isinstance(f.dataType, ArrayType) else f.dataType, True)
                       for f in schema.fields])


def read_export(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> DataFrame:
    """One landed report with its declared schema, whatever the file format."""
    schema = schemas.TABLES[table]
    if fmt != "csv":
        return spark.read.schema(schema).format(fmt).load(path)
    flat = _flat_schema(schema)
    df = spark.read.schema(flat).option("header", "true").csv(path)
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, ArrayType):
            split = F.split(F.col(f.name), LIST_SEPARATOR)
            parsed = F.when(F.col(f.name).isNull() | (F.col(f.name) == ""), F.lit(None)).otherwise(split)
            cols.append(parsed.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def id_from_resource(c: Column, position: int = -1) -> Column:
    """The id segment of a resource name such as ``customers/1/conversionActions/7`` (last by default)."""
    parts = F.split(c, "/")
    return F.element_at(parts, position) if position < 0 else F.get(parts, position)


def flatten_report(nested: DataFrame, columns: Mapping[str, str | Column]) -> DataFrame:
    """A flat report from nested records: ``alias -> field path or Column``.

    Field paths use dots (``campaign.app.id``); a path through a repeated field
    takes that field from every entry (``assets.asset_id`` gives an array).
    Resource names can be cut to ids with ``id_from_resource``.
    """
    return nested.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()])
