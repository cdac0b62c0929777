"""Web archives (WARC): write pages with repeated payloads stored once, and read archives back.

Reading does not trust the record mark, which a payload may hold as well. Tasks
cut the archives at every mark and note for each candidate where its record
would end. From the start of a file these offsets form a chain; pointer jumping
finds all candidates on it at once, and the others are parts of payloads.
Payloads are worked on where they are read; only offsets and headers are
shuffled. Records whose payload holds a mark are put together in a second read.
"""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.folders import new_folder, stored

MARK = "WARC/1.0\r\n"
GAP = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
# Bytes that no record reaches; a size above it is not that of a record.
LONGEST = 1 << 40
LEAST_REVISIT = 1000
_FIELDS = "page_id long, type string, refers_to long, digest string, payload_bytes long"


def write_archive(pages: DataFrame, folder: str | None = None, compression: str = "gzip") -> str:
    """Write a record for each row of (page_id, url, html); returns the folder.

    All records are dated with the time of writing. Of rows with equal payloads of at least LEAST_REVISIT bytes, the one with the
    largest page_id keeps the payload and the others refer to it; rows that share
    that page_id all keep it. A null html is an empty payload.
    """
    folder, written = folder or new_folder(pages.sparkSession, "archive"), datetime.now(timezone.utc)
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html")).withColumns(
        {"digest": F.sha1("html"), "bytes": F.octet_length("html")})
    holders = (pages.select("page_id", payload.alias("html")).where(F.octet_length("html") >= LEAST_REVISIT)
               .groupBy(F.sha1("html").alias("digest")).agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
               .where("copies > 1").drop("copies"))
    rows = rows.join(holders, "digest", "left")
    revisit = F.coalesce(F.col("holder") != F.col("page_id"), F.col("holder").isNotNull())

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))

    def page(number: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))

    # A line break in an address would end its header.
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")
    record = F.concat(
        F.lit(MARK), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page(F.col("page_id"))), line("WARC-Date", F.lit(f"{written:%Y-%m-%dT%H:%M:%SZ}")),
        line("WARC-Target-URI", address), F.when(revisit, F.concat(
            line("WARC-Refers-To", page(F.col("holder"))), line("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), line("WARC-Payload-Length", F.col("bytes")),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes"))), F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("html")))
    # Records end with two line breaks, which is what the writer puts after each row.
    rows.select(record.alias("value")).write.option("lineSep", GAP).option("compression", compression).text(folder)
    return folder


def _fragments(spark: SparkSession, folder: str) -> DataFrame:
    """What lies between the marks of each file, numbered in order; every read numbers alike."""
    return spark.read.option("lineSep", MARK).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("number"), F.col("value").cast("binary").alias("value"))


def _chain(table: pa.Table) -> pa.Table:
    """The records of one file from all its fragments: those that jumps from its start reach.

    `parts` are the fragments up to the next record, whose marks belong to the payload.
    """
    table = table.sort_by([("block", "ascending"), ("number", "ascending")])
    ends = np.cumsum(table["length"].to_numpy() + len(MARK))
    starts = ends - table["length"].to_numpy()  # behind the mark that precedes the fragment
    after = starts + table["record"].to_numpy() + len(GAP) + len(MARK)
    count = len(starts)
    jump = np.append(np.searchsorted(starts, after), count)
    jump[:-1][(jump[:-1] < count) & (np.append(starts, 0)[jump[:-1]] != after)] = count
    jump[:-1][table["record"].is_null().to_numpy()] = count
    jump[:1] = min(1, count)  # what precedes the first mark
    reached = np.zeros(count + 1, bool)
    reached[0] = True
    for _ in range(max(1, count).bit_length()):
        reached[jump[reached]] = True
        jump = jump[jump]
    on = np.flatnonzero(reached[:count])[1:]
    bounds = np.append(on, count if len(on) else [])
    parts = pa.ListArray.from_arrays(pa.array((bounds - bounds[:1]).astype(np.int32)) if len(on) else pa.array([0], pa.int32()),
                                     table["number"].combine_chunks()[int(on[0]) if len(on) else count :])
    return table.take(pa.array(on)).append_column("parts", parts).drop_columns(["block", "length", "record"])


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the archives in a folder: `page_id`, `type`, `refers_to`, `digest`, `payload_bytes` and `intact`.

    `intact` tells whether the stored payload has the digest its header states.
    A record that breaks off, and all after it in its file, are not returned.
    """
    head = F.substring_index(F.col("value").cast("string"), GAP, 1)
    size = F.regexp_extract("head", r"(?i)(?:^|\r\n)Content-Length: *([0-9]+)", 1)
    # A mark in a payload can be followed by any size, also one beyond all files.
    body = F.expr("substring(value, head_length + 1, int(least(size, octet_length(value))))")
    fragments = (_fragments(spark, folder).withColumn("head", head)
                 .withColumn("head_length", F.octet_length("head") + len(GAP))
                 .withColumn("size", size.try_cast("long")))

    def field(name: str, pattern: str) -> Column:
        found = F.regexp_extract("head", rf"(?i)(?:^|\r\n){name}: *{pattern}", 1)
        return F.when(F.col("size").isNotNull(), F.nullif(found, F.lit("")))

    notes = stored(fragments.select(
        "file", "block", "number", F.octet_length("value").cast("long").alias("length"),
        F.when(F.col("size") < LONGEST, F.col("head_length") + F.col("size")).alias("record"),
        field("WARC-Record-ID", "<urn:page:(-?[0-9]+)>").try_cast("long").alias("page_id"),
        field("WARC-Type", "([a-z]+)").alias("type"),
        field("WARC-Refers-To", "<urn:page:(-?[0-9]+)>").try_cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", "sha1:([0-9a-f]+)").alias("digest"),
        field("WARC-Payload-Length", "([0-9]+)").try_cast("long").alias("payload_bytes"), F.sha1(body).alias("sha1")), "candidates")
    records = stored(notes.groupBy("file").applyInArrow(
        _chain, f"file string, number long, {_FIELDS}, sha1 string, parts array<long>"), "records")
    whole, broken = records.where("size(parts) = 1"), records.where("size(parts) > 1")
    if not broken.isEmpty():
        wanted = broken.select("file", F.explode("parts").alias("number"), F.col("number").alias("first"))
        joined = (_fragments(spark, folder).join(wanted, ["file", "number"]).groupBy("file", "first")
                  .agg(F.array_sort(F.collect_list(F.struct("number", "value"))).alias("parts"))
                  .withColumn("value", F.aggregate(
                      F.slice("parts", 2, F.size("parts")), F.col("parts")[0]["value"],
                      lambda a, part: F.concat(a, F.lit(MARK).cast("binary"), part["value"])))
                  .withColumn("head", head).withColumn("head_length", F.octet_length("head") + len(GAP))
                  .withColumn("size", size.try_cast("long"))
                  .select("file", F.col("first").alias("number"), F.sha1(body).alias("sha1")))
        whole = whole.union(broken.drop("sha1").join(joined, ["file", "number"]).select(whole.columns))

    return whole.select("page_id", "type", "refers_to", "digest", "payload_bytes", (
        (F.col("type") == "revisit") | (F.col("sha1") == F.col("digest"))).alias("intact"))
