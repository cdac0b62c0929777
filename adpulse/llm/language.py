"""Language of texts by compression.

Each language has a dictionary of raw sample text. A text is compressed with
every dictionary in turn; the language whose dictionary makes it smallest is the
one it is written in. When the runner-up comes close, the answer is marked as
not certain.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.text import slices

DICTIONARY_BYTES = 110_000
LEVEL = 3
MARGIN = 0.01


def _letters(texts: pa.Array) -> list[str | None]:
    """Texts in lower case with whatever is no letter as single spaces, so that layout and numbers don't count."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}]+", " ").to_pylist()


def dictionaries(examples: DataFrame, size: int = DICTIONARY_BYTES) -> DataFrame:
    """A dictionary (lang, content) for each language of rows (text, lang, key).

    Each is made of about `size` bytes of text, from examples chosen by a hash of
    `key`: the same ones on every run. Rows without a language or text don't count.
    """
    examples = examples.where("lang is not null and text is not null and text != ''")
    totals = examples.groupBy(F.col("lang").alias("of")).agg(
        F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes"))
    share = F.greatest(F.lit(2.0 * size) / F.col("bytes"), F.lit(20.0) / F.col("rows"))
    place = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / (1 << 30)
    # One row for each language; joined before the shuffle, so that only the chosen texts are shuffled.
    chosen = examples.join(F.broadcast(totals), F.col("lang") == F.col("of")).where(place < share)

    def joined(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("place", "ascending"), ("text", "ascending")])
        content = "".join(_letters(rows["text"])).encode()[:size]
        return pa.table({"lang": rows["lang"][:1], "content": pa.array([content], pa.binary())})

    return chosen.select("lang", "text", place.alias("place")).groupBy("lang").applyInArrow(joined, "lang string, content binary")


def identify(documents: DataFrame, samples: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): `lang_pred`, `score` (0 to 1: how far the runner-up is behind) and `certain`.

    Null texts and texts without a letter are `und`, as are all without any
    dictionary. Equal sizes go to the language first by name. The dictionaries go
    to every task, about a tenth of a megabyte for each language.
    """
    learnt = sorted((row.lang, bytes(row.content)) for row in samples.collect())

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = []
        for _, content in learnt:
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(
                dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False))
        for batch in slices(batches):
            names, scores = [], []
            for text in _letters(batch["text"]):
                if not learnt or not (text or "").strip():
                    names.append("und")
                    scores.append(0.0)
                    continue
                data = text.encode()
                sizes = sorted((len(c.compress(data)), name) for c, (name, _) in zip(compressors, learnt))
                names.append(sizes[0][1])
                scores.append(1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array([score >= MARGIN for score in scores], pa.bool_())], ["doc_id", "lang_pred", "score", "certain"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        identified, "doc_id long, lang_pred string, score double, certain boolean")
