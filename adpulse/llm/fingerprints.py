"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases where deterministic coin tossing on
neighbouring symbols has a local maximum. Equal phrases get equal names, and the
names are parsed again, level by level. Where a phrase ends depends only on the
symbols close by, so equal passages share all their inner names at any offset.
The fingerprint is a minwise sample of the names of the upper levels.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.folders import stored
from adpulse.llm.text import mix, powers, slices, text_bytes

LEVELS = 5
SAMPLED = 3
SIZE = 64
PARTITION_BYTES = 16 << 20
_SEEDS = mix(np.arange(11, 11 + SIZE, dtype=np.uint64)) | np.uint64(1)


def _toss(names: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Small labels of symbols, unlike their neighbours': the lowest bit in which a symbol differs from the one before, and its value."""
    labels = names
    for _ in range(4):
        apart = labels.copy()
        apart[1:] ^= labels[:-1]
        apart[heads] = 1
        bit = np.bitwise_count((apart & (~apart + apart.dtype.type(1))) - apart.dtype.type(1))
        labels = (2 * bit + ((labels >> bit.astype(labels.dtype)) & labels.dtype.type(1)).astype(np.uint8)).astype(np.uint8)
    return labels


def _parse(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level up: names of the phrases, and where each text's begin."""
    start = np.zeros(len(names) + 1, bool)
    start[first] = True
    fresh = start[:-1].copy()
    fresh[1:] |= names[1:] != names[:-1]
    at = np.flatnonzero(fresh)
    runs = np.diff(np.append(at, len(names)))
    names = np.where(runs > 1, mix(names[at] + runs.astype(np.uint64)), names[at])
    heads = start[at]
    labels = _toss(names, heads)
    cut = heads.copy()
    cut[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~heads[2:]
    begin = np.flatnonzero(cut)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(names) * powers(len(names))[0])])
    ends = np.append(begin[1:], len(names))
    phrases = mix((sums[ends] - sums[begin]) * powers(len(sums))[1][begin])
    return phrases, np.searchsorted(at[begin], first)


def fingerprint(column: pa.Array) -> np.ndarray:
    """A row of SIZE bytes for each text; empty texts have zeros."""
    data, first = text_bytes(column)
    result = np.zeros((len(column), SIZE), np.uint8)
    some = np.flatnonzero(np.diff(first))
    if not len(some):
        return result
    names, first = data + np.uint64(1), np.append(first[some], len(data))
    low = np.full((SIZE, len(some)), np.iinfo(np.uint64).max)
    for level in range(1, LEVELS + 1):
        names, first = _parse(names, first)
        if level >= SAMPLED:
            for k, seed in enumerate(_SEEDS):
                low[k] = np.minimum(low[k], np.minimum.reduceat(names * seed, first[:-1]))
    result[some] = (mix(low) >> np.uint64(56)).astype(np.uint8).T
    return result


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of names in common, 0 to 1, without what bytes agree by chance."""
    return np.clip(((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256), 0, 1)


_COLUMNS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def _compared(ids: pa.Array, texts: list[str], following: list[str]) -> pa.RecordBatch:
    edited = [text[: len(text) - len(text) // 3] + after[: len(text) // 3] for text, after in zip(texts, following)]
    marks, changed = fingerprint(pa.array(texts, pa.large_string())), fingerprint(pa.array(edited, pa.large_string()))
    if texts[1:] == following[:-1]:
        after = np.vstack([marks[1:], fingerprint(pa.array(following[-1:], pa.large_string()))])
    else:
        after = fingerprint(pa.array(following, pa.large_string()))
    return pa.RecordBatch.from_arrays([
        ids, pa.array(map(len, texts), pa.int64()),
        pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
        pa.array([m.tobytes().hex() for m in marks]), pa.array([m.tobytes().hex() for m in changed]),
        pa.array(likeness(marks, changed)), pa.array(likeness(marks, after))],
        [column.split()[0] for column in _COLUMNS.split(", ")])


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The edited copy has its last third replaced by the beginning of the next
    document's text, going down by doc_id and from the last back to the first.
    Null texts are empty. Rows that share a doc_id stand in the order of a hash
    of their text.

    The texts are sorted once, by ranges of doc_id. A task knows the next text of
    all its rows but the last; those few rows are finished in a second step.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    count = rows.agg(F.ceil(F.sum(F.octet_length("text")) / PARTITION_BYTES)).first()[0] or 1
    ranges = (rows.repartitionByRange(int(count), F.col("doc_id").desc())
              .sortWithinPartitions(F.col("doc_id").desc(), F.xxhash64("text")))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held = None

        def edge(row: pa.RecordBatch, name: str) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"doc_id": row["doc_id"][0].as_py(), "part": part, "edge": name, "text": row["text"][0].as_py()}], schema)

        for batch in slices(batches):
            if held is None:
                yield edge(batch, "first")
            else:
                texts = held["text"].to_pylist()
                done = _compared(held["doc_id"], texts, [*texts[1:], batch["text"][0].as_py()])
                blank = [pa.nulls(done.num_rows, schema.field(name).type) for name in ("part", "edge", "text")]
                yield pa.RecordBatch.from_arrays([*done.columns, *blank], schema=schema)
            held = batch
        if held is not None:
            if held.num_rows > 1:
                texts = held["text"].to_pylist()
                done = _compared(held["doc_id"][:-1], texts[:-1], texts[1:])
                blank = [pa.nulls(done.num_rows, schema.field(name).type) for name in ("part", "edge", "text")]
                yield pa.RecordBatch.from_arrays([*done.columns, *blank], schema=schema)
            yield edge(held.slice(held.num_rows - 1), "last")

    kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64(), "int": pa.int32()}
    columns = f"{_COLUMNS}, part int, edge string, text string"
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, columns.split(", "))])
    found = stored(ranges.mapInArrow(compared, columns), "fingerprints")

    # The next part with rows for each part; a number for each task, no texts.
    order = Window.orderBy("part")
    parts = found.where("edge = 'first'").select("part")
    parts = parts.select("part", F.coalesce(F.lead("part").over(order), F.min("part").over(Window.partitionBy())).alias("next"))
    last = found.where("edge = 'last'").select("doc_id", "part", "text").join(parts, "part")
    heads = found.where("edge = 'first'").select(F.col("part").alias("next"), F.col("text").alias("following"))

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield _compared(batch["doc_id"], batch["text"].to_pylist(), batch["following"].to_pylist())

    rest = last.join(heads, "next").select("doc_id", "text", "following").mapInArrow(finished, _COLUMNS)
    return found.where("edge is null").drop("part", "edge", "text").union(rest)
