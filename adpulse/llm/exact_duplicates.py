"""Exact duplicates by a stream with keyed state that never expires.

Documents are entered in a register: the digest of their text, their doc_id and
a locator, the file and the row in it where the text lies. A stream reads what
is new in the register and keeps for each digest, on disk in RocksDB, how many
texts had it and the doc_id and locator of the one that stays. The state lies in
a folder, so later deliveries continue it, and a run that breaks off is resumed.

A digest that occurs more than once is only a hint: whole texts are compared
wherever one does, and texts that differ are told apart. Everything is built-in
Spark functions.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.folders import new_folder, stored
from adpulse.sources.storage import read_if_present

# A digest with more than this share of all rows is dealt over several tasks; so many digests at most have it.
FREQUENT = 1000
_REGISTER = "doc_id long, file string, row long, digest binary"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # All state partitions of an executor share this much memory outside its heap.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "300",
    # Reserving disk space ahead costs megabytes for every partition, however small its state.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def folded(text: str) -> Column:
    """The text with A-Z in lower case and everything else as it is; null is empty."""
    value = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(value) == F.char_length(value), F.lower(value)).otherwise(
        F.translate(value, string.ascii_uppercase, string.ascii_lowercase))


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the time of a block."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _texts(documents: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    place = documents.metadataColumn("_metadata")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), place["file_path"].alias("file"),
                            place["row_index"].alias("row"), folded("text").alias("text"))
    return rows.withColumn("digest", digest(F.col("text")))


def register(documents: DataFrame, folder: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Enter the documents of files that the register in `folder` doesn't know yet."""
    rows = _texts(documents, digest).drop("text").select("doc_id", "file", "row", "digest")
    known = read_if_present(documents.sparkSession, f"{folder}/register", _REGISTER)
    if known is not None:
        rows = rows.join(known.select("file").distinct(), "file", "left_anti").select(rows.columns)
    rows.write.mode("append").parquet(f"{folder}/register")


def retained(spark: SparkSession, folder: str) -> DataFrame:
    """Let the stream take in what is new in the register; returns its state: `digest`, `copies` and `kept`.

    `kept` (doc_id, file, row) is the text with the largest doc_id, and of several
    with that doc_id the last by file and row. Rows without a doc_id come last.
    """
    with _settings(spark, _STATE_SETTINGS):
        rows = spark.readStream.schema(_REGISTER).parquet(f"{folder}/register")
        state = rows.groupBy("digest").agg(F.count("*"), F.max(F.struct("doc_id", "file", "row")))
        (state.writeStream.outputMode("update").format("noop").option("checkpointLocation", f"{folder}/stream")
         .trigger(availableNow=True).start().awaitTermination())
        held = spark.read.format("statestore").load(f"{folder}/stream")
        return stored(held.select("key.digest", F.col("value.count").alias("copies"), F.col("value.max").alias("kept")), "retained")


def _with_groups(rows: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """Rows joined to the group of their digest.

    Rows of a frequent digest are dealt over as many parts as it has thousandths
    of all rows, and its group is repeated for each, so no task gets them all.
    """
    parts = F.expr(f"copies * {FREQUENT} div {max(total, 1)}")
    frequent = groups.select("digest", parts.alias("parts")).where("parts > 0")
    dealt = rows.join(F.broadcast(frequent), "digest", "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64("file", "row"), F.col("parts") + 1), F.lit(0))).drop("parts")
    repeated = groups.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts)))
    return dealt.join(repeated, ["digest", "part"]).drop("part")


def exact_duplicates(documents: DataFrame, folder: str | None = None,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Per row of (doc_id, text): `doc_id`, `keep_id`, `group_size`, `kept` and `digest`.

    Texts are equal if they are so after A-Z is lower-cased; null counts as empty.
    Of equal texts the row with the largest doc_id stays; if rows share it, one
    does. Documents must be read from files, as the locators name places in them.
    With a lasting `folder` the state of earlier runs is continued: files taken in
    before are not counted again, and new files join the groups that are there.
    `documents` then has to hold the earlier files too.
    """
    spark = documents.sparkSession
    folder = folder or new_folder(spark, "exact-duplicates")
    register(documents, folder, digest)
    state = retained(spark, folder)
    total = state.agg(F.sum("copies")).first()[0] or 0

    # Copies collapse in the tasks that read them, so a large group sends one text per task.
    different = _texts(documents, digest).select("digest", "text").distinct().groupBy("digest").agg(F.count("*").alias("texts"))
    clashing = stored(different.where("texts > 1").select("digest"), "clashing-digests")

    rows = spark.read.schema(_REGISTER).parquet(f"{folder}/register")
    grouped = _with_groups(rows, state, total).select("doc_id", "file", "row", "digest", "copies", "kept")
    if not clashing.isEmpty():
        texts = _texts(documents, digest).join(clashing, "digest", "left_semi")
        groups = texts.groupBy("digest", "text").agg(
            F.count("*").alias("copies"), F.max(F.struct("doc_id", "file", "row")).alias("kept"))
        told_apart = texts.join(groups, ["digest", "text"]).select(grouped.columns)
        grouped = grouped.join(clashing, "digest", "left_anti").select(grouped.columns).union(told_apart)
    return grouped.select(
        "doc_id", F.col("kept.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        ((F.col("file") == F.col("kept.file")) & (F.col("row") == F.col("kept.row"))).alias("kept"), "digest")
