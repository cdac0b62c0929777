"""The corpus operators over a folder of tables: functions of (spark, tables_dir).

Tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding), as Parquet. Tokenizer files lie in the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import (clustering, exact_duplicates, fingerprints, language, mixing, near_duplicates, personal_data, pieces,
                         quality, source_divergence, token_files, toxicity, warc)

END_ID = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A fifth of the documents, by a checksum of their id, from which no model learns."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and digest of the fixed forms, and all spans found."""
    found = personal_data.personal_data(_table(spark, tables_dir, "documents"))

    def count(number: int, kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    counts = [count(number, kind) for number, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.written(F.col("base")), 256).alias("base_sha256"),
                        personal_data.written(F.col("spans")).alias("spans"))


def toxicity_model(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The toxicity classifier learnt from the labelled documents that are not held out."""
    labels = _table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.train(documents.select("doc_id", "text"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, by a classifier learnt from labelled documents outside the held-out fifth."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(documents, toxicity_model(spark, documents, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by four fifths of their four-word shingles, and which one to keep."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), size=4, percent=80)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.mix(_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current policy for each document."""
    rows = quality.ledger(_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~quality.passes("base")).alias("base_failed"), quality.passes("v1").alias("kept"), "failures")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document and whether they decode to its text."""
    return pieces.encode(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and an edited copy, and how alike they and the next document are."""
    return fingerprints.compare_with_next(_table(spark, tables_dir, "documents"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to web archives with repeated payloads stored once, as read back from them."""
    folder = warc.write_archive(_table(spark, tables_dir, "pages"))
    return warc.read_archive(spark, folder).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to", "intact")


def token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as token ids in files of equal-length sequences, as read back from them."""
    files = token_files.write_tokens(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), END_ID)
    return token_files.read_documents(files)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learnt from labelled documents outside the held-out fifth."""
    documents = _table(spark, tables_dir, "documents")
    samples = language.dictionaries(documents.where(~held_out()).select("text", "lang", F.col("doc_id").alias("key")))
    return language.identify(documents, samples).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "certain")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of equal text, A-Z in any case, and which one of them stays."""
    rows = exact_duplicates.exact_duplicates(_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each one apart."""
    return source_divergence.source_divergence(_table(spark, tables_dir, "documents"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of the embeddings around 40 centroids."""
    return clustering.cluster(_table(spark, tables_dir, "embeddings"))
