"""From raw documents to token ids: the stages of a training corpus, each a table for the next.

`STAGES` names them in order. A stage is a function of (spark, docs, tables_dir)
that returns documents with the same columns, only the last returns token ids.
Null texts count as empty and stay. Rows that share a doc_id but not their text
are documents of their own; of rows that share both, one stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import mixing, near_duplicates, personal_data, pieces, queries, toxicity
from adpulse.llm.folders import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier, learnt from `labels`, scores 0.5 or higher."""
    model = queries.toxicity_model(spark, docs, tables_dir)
    return toxicity.score(docs, model, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each group that shares four fifths of its five-word shingles.

    Of rows that repeat both doc_id and text one stays, also where the text is empty.
    """
    groups = near_duplicates.grouped(docs.select("doc_id", "text"), size=5, percent=80)
    # Most rows are neither dropped nor repeated; only texts of repeated ones are shuffled to choose one.
    marks = stored(groups.groupBy(F.col("row_key").alias("_row_key")).agg(
        F.count("*").alias("_copies"), F.min(F.col("row_key") == F.col("first_key")).alias("_first"))
        .where("not _first or _copies > 1").drop("_copies"), "marked-rows")
    marked = docs.withColumn("_row_key", near_duplicates.row_key()).join(marks, "_row_key", "left")
    repeated = marked.where("_first").dropDuplicates(["_row_key"])
    return marked.where("_first is null").union(repeated).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, such as <email>, and bring `n_chars` up to date."""
    found = personal_data.personal_data(docs).where(F.size("spans") > 0).select(
        F.col("row_key").alias("_row_key"), F.col("spans").alias("_spans")).dropDuplicates(["_row_key"])
    joined = docs.join(found, F.xxhash64("doc_id", "text") == F.col("_row_key"), "left")
    masked = joined.withColumn("text", F.when(
        F.col("_spans").isNotNull(), personal_data.redact(F.col("text"), F.col("_spans"))).otherwise(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source up to its share of all words; documents of small sources come up to three times."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each text; the model lies in the folder that TOKENIZER_DIR names."""
    return pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents`, each written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, tables_dir)
        if number < len(STAGES) - 1:
            docs = stored(docs, "documents")
    return docs
