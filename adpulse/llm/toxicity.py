"""Toxicity of texts: a linear classifier of character n-grams scaled by naive Bayes log-count ratios.

A feature is whether an n-gram (of characters in lower case, with a space before
and after the text) occurs in a text; its value is the log of how much more
often toxic texts have it than others. Logistic regression weighs the scaled
features. N-grams that hardly tell the classes apart have values near zero and
are left out, so the model is a small table and scoring a text is one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from adpulse.llm.text import prefix_hashes, slices, span_hashes, text_bytes

SIZE = 5
TRAINING_ROWS = 8_000
_BITS = np.uint64(64 - 22)


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams in a column of texts, and the row of each."""
    edge, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    lowered = pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), ""))
    padded = pc.binary_join_element_wise(edge, lowered, edge, none)
    data, offsets = text_bytes(padded)
    # Characters start at every byte that doesn't continue one in UTF-8.
    starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first, end = starts[:-SIZE], starts[SIZE:]
    rows = np.repeat(np.arange(len(column)), np.diff(offsets))
    inside = rows[first] == rows[end - 1]
    return span_hashes(prefix_hashes(data), first[inside], end[inside]), rows[first[inside]]


def _fit(table: pa.Table) -> pa.Table:
    """Weights by n-gram hash from rows (text, label); the hash 0 holds the intercept."""
    labels = table["label"].to_numpy().astype(float)
    # The rows come in no fixed order, but sums over them do not depend on it beyond rounding.
    counts = np.zeros((2, 1 << 22), np.float32)
    for batch in slices(iter(table.to_batches())):
        grams, rows = _grams(batch["text"])
        pairs = np.unique((rows.astype(np.uint64) << np.uint64(22)) | (grams >> _BITS))
        of = batch["label"].to_numpy(zero_copy_only=False)[(pairs >> np.uint64(22)).astype(np.int64)].astype(np.int64)
        np.add.at(counts, (of, (pairs & np.uint64((1 << 22) - 1)).astype(np.int64)), 1)
    toxic, rest = labels.sum(), len(labels) - labels.sum()
    ratio = np.log((counts[1] + 1) / (toxic + 2)) - np.log((counts[0] + 1) / (rest + 2))
    telling = (np.abs(ratio) >= 1) & (counts.sum(axis=0) >= 5)
    hashes, rows = [], []
    done = 0
    for batch in slices(iter(table.to_batches())):
        grams, at = _grams(batch["text"])
        keep = telling[(grams >> _BITS).astype(np.int64)]
        hashes.append(grams[keep])
        rows.append(at[keep] + done)
        done += batch.num_rows
    names, columns = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_inverse=True)
    cells = np.unique(np.concatenate([np.zeros(0, np.int64), *rows]) * max(1, len(names)) + columns)
    row, column = np.divmod(cells, max(1, len(names)))
    occurs = [np.bincount(column, weights=w, minlength=len(names)) for w in (labels[row], 1 - labels[row])]
    ratio = np.log((occurs[0] + 1) / (toxic + 2)) - np.log((occurs[1] + 1) / (rest + 2))
    scale = ratio[column]
    weight, bias = np.zeros(len(names)), np.log((toxic + 1) / (rest + 1))
    first, second = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, 301):
        margin = bias + np.bincount(row, weights=weight[column] * scale, minlength=len(labels))
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        slope = np.append(np.bincount(column, weights=error[row] * scale, minlength=len(names)) + 0.3 * weight,
                          error.sum()) / max(1, len(labels))
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        move = 0.03 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weight, bias = weight - move[:-1], bias - move[-1]
    weight = weight * ratio
    kept = np.abs(weight) > 1e-3
    return pa.table({"gram": np.append(names[kept], np.uint64(0)).view(np.int64), "weight": np.append(weight[kept], bias)})


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Fit the classifier on documents (doc_id, text) with labels (doc_id, label 0 or 1); returns its table (gram, weight).

    About `rows` labels at most are used, chosen by a hash of doc_id: the same
    ones on every run. They are few enough to send to every task, so no text is
    shuffled but theirs. Missing labels don't count; a document labelled twice
    counts twice.
    """
    labels = labels.where("label is not null")
    share = rows / max(rows, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return (documents.join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("int").alias("label"))
            .groupBy().applyInArrow(_fit, "gram long, weight double"))


def score(documents: DataFrame, model: DataFrame, column: str = "score") -> DataFrame:
    """Add `column`, the estimated probability that the text is toxic (null and empty texts: the base rate).

    Without a single labelled example nothing counts as toxic.
    The model table goes to every task; its size is bounded by the training rows.
    """
    table = model.toPandas().sort_values("gram", key=lambda c: c.astype("uint64"))
    names, weights = table["gram"].to_numpy().view(np.uint64), table["weight"].to_numpy()
    bias = float(weights[names == 0].sum()) if len(names) else -30.0
    names, weights = names[names != 0], weights[names != 0]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(1 << 22, bool)
        known[(names >> _BITS).astype(np.int64)] = True
        for batch in slices(batches):
            grams, rows = _grams(batch["text"])
            hits = np.flatnonzero(known[(grams >> _BITS).astype(np.int64)])
            grams, rows = grams[hits], rows[hits]
            at = np.minimum(np.searchsorted(names, grams), max(0, len(names) - 1))
            same = names[at] == grams if len(names) else np.zeros(0, bool)
            row, gram = np.divmod(np.unique(rows[same] * max(1, len(names)) + at[same]), max(1, len(names)))
            margin = bias + np.bincount(row, weights=weights[gram], minlength=batch.num_rows)
            yield batch.append_column(column, pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30)))))

    documents = documents.drop(column)
    return documents.mapInArrow(scored, StructType([*documents.schema, StructField(column, DoubleType())]))
