"""Quality rules as a ledger of bits.

Every rule is evaluated once. The ledger keeps, for each document, the
measurements and one integer whose bits say which rules failed. A policy is a
named set of rules: applying one, or asking what it would keep without one of
its rules, is bit arithmetic over the ledger and never reads a text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.text import mix, prefix_hashes, slices, span_hashes, text_bytes, windows, words

WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")

# Conditions under which a rule fails; the position of a rule is its bit and never changes.
RULES = {
    "too_short": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "capitals": "2 * n_capitals > word_chars",
    "word_length": "word_chars > 20 * n_words",
}
POLICIES = {
    "base": ("too_short", "repeated_words"),
    "v1": tuple(RULES),
}
_BYTES = np.arange(256, dtype=np.uint8)
_SYMBOL = np.isin(_BYTES, np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_SPACE = np.isin(_BYTES, np.frombuffer(b" \t\n\v\f\r", np.uint8))


def _per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marks lie between each two offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[offsets])


def _measure(column: pa.Array) -> list[np.ndarray]:
    data, offsets = text_bytes(column)
    found = words(data, offsets)
    rows = len(column)
    salt = mix(np.arange(1, rows + 1, dtype=np.uint64))
    solid = ~_SPACE[data]
    letters = solid & ((data & 0xC0) != 0x80)
    edges = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    lines = np.stack([edges[:-1], edges[1:] - (data[edges[1:] - 1] == 10)]) if len(edges) > 1 else np.zeros((2, 0), np.int64)
    filled = np.concatenate([[0], np.cumsum(solid, dtype=np.int64)])
    lines = lines[:, filled[lines[1]] > filled[lines[0]]]
    of = np.searchsorted(offsets, lines[0], side="right") - 1
    first = np.unique(mix(span_hashes(prefix_hashes(data), *lines) + salt[of]), return_index=True)[1]
    n_lines = np.bincount(of, minlength=rows)
    hashes, at = windows(found, WINDOW)
    _, which, times = np.unique(mix(hashes + salt[found.rows()[at]]), return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    covered = np.zeros(len(found.hashes) + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + WINDOW, -1)
    return [found.counts(), _per_row(letters, offsets), _per_row(_SYMBOL[data], offsets), _per_row(_CAPITAL[data], offsets),
            n_lines, n_lines - np.bincount(of[first], minlength=rows), _per_row(np.cumsum(covered[:-1]) > 0, found.first)]


def measure(documents: DataFrame) -> DataFrame:
    """Per row of (doc_id, text) its MEASURES; a null text measures as an empty one.

    `n_dup_lines` are lines with a word that equal an earlier one, and
    `n_repeat_words` the words inside runs of eight that occur more than once.
    """
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = [pa.array(v, pa.int64()) for v in _measure(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *values], ["doc_id", *MEASURES])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measured, "doc_id long, " + ", ".join(f"{name} long" for name in MEASURES))


def bits(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def ledger(documents: DataFrame) -> DataFrame:
    """The measurements with `failures`, the bits of the rules that failed."""
    failures = sum((F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())), F.lit(0))
    return measure(documents).withColumn("failures", failures.cast("long"))


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes every rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents it fails, and those only it rejects (kept if the rule went)."""
    mask = bits(POLICIES[policy])
    patterns = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count("*").alias("documents"))
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(bits((rule,))).alias("bit")) for rule in POLICIES[policy]]))
    return (patterns.select("failed", "documents", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("documents")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("documents")).otherwise(0)).alias("only_this")))
