"""Encoding and decoding with a SentencePiece BPE model as a weighted transducer.

The model is compiled once for each worker: the normaliser (spaces become word
marks, one more in front), an arc for every piece and 256 arcs for single bytes
that stand in for unknown characters. A pair of pieces may follow each other at
no cost when merging their joined text gives exactly these two again, and at
infinite cost otherwise. Composed with an input this leaves one path of finite
weight, which is the encoding; the shortest path to each position is extended
from left to right.

No piece holds certain pairs of neighbouring characters, so no path crosses them
inside a piece. The input is cut there and the parts, mostly words, are looked
up once each.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.tasks import worker_cache
from adpulse.llm.text import slices

MARK = "▁"
PAIRS_HELD = 1 << 20


class Transducer:
    """Arcs of a BPE model with byte fallback, and shortest paths through them."""

    def __init__(self, model: bytes):
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = range(source.get_piece_size())
        self.text = [source.id_to_piece(i) for i in pieces]
        special = [source.is_control(i) or source.is_unknown(i) or source.is_unused(i) for i in pieces]
        self.bytes = {int(self.text[i][1:-1], 16): i for i in pieces if source.is_byte(i)}
        whole = [i for i in pieces if not special[i] and not source.is_byte(i)]
        self.arcs = {self.text[i]: i for i in whole}
        self.rank = {self.text[i]: -source.get_score(i) for i in whole}
        self.longest = max(map(len, self.arcs))
        self.joined = {a + b for piece in self.arcs for a, b in zip(piece, piece[1:])}
        self.follows: dict[tuple[int, int], bool] = {}
        self.fallback = {i: value for value, i in self.bytes.items()}
        self.key = hashlib.sha256(model).hexdigest()
        self.spelled = [bytes([self.fallback[i]]) if i in self.fallback else self.text[i].encode() for i in pieces]

    def merged(self, text: str) -> list[str]:
        """The text after merging neighbours as long as a piece comes of it, the best piece first."""
        parts = list(text)
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: self.rank.get(parts[i] + parts[i + 1], np.inf))
            if parts[best] + parts[best + 1] not in self.rank:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def free(self, before: int, after: int) -> bool:
        """Whether the step from one piece to another has no cost."""
        known = self.follows.get((before, after))
        if known is None:
            a, b = self.text[before], self.text[after]
            known = before in self.fallback or self.merged(a + b) == [a, b]
            if len(self.follows) > PAIRS_HELD:
                self.follows.clear()
            self.follows[before, after] = known
        return known

    def path(self, text: str) -> list[int]:
        """Ids on the shortest path over normalised text."""
        last: list[int | None] = [None] * (len(text) + 1)
        back = [0] * (len(text) + 1)
        arcs, follows, longest = self.arcs, self.follows, self.longest
        for end in range(1, len(text) + 1):
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                piece = arcs.get(text[start:end])
                if piece is None:
                    continue
                if start:
                    before = last[start]
                    if before is None:
                        continue
                    free = follows.get((before, piece))
                    if not (self.free(before, piece) if free is None else free):
                        continue
                last[end], back[end] = piece, start
                break
            else:
                if text[end - 1] not in arcs:
                    last[end], back[end] = self.bytes[text[end - 1].encode()[-1]], end - 1
        ids: list[int] = []
        end = len(text)
        while end:
            if last[end] in self.fallback:
                ids.extend(self.bytes[value] for value in reversed(text[end - 1].encode()))
            else:
                ids.append(last[end])
            end = back[end]
        return ids[::-1]

    def parts(self, text: str) -> list[str]:
        """The text cut between characters that no piece joins."""
        cuts = [0, *(i for i in range(1, len(text)) if text[i - 1 : i + 1] not in self.joined), len(text)]
        return [text[a:b] for a, b in zip(cuts, cuts[1:])]

    def part(self, text: str, parts: dict[str, bytes]) -> bytes:
        """Ids of what lies between two cuts; `parts` keeps those of short ones."""
        ids = parts.get(text)
        if ids is None:
            ids = np.array(self.path(text), "<u2").tobytes()
            if len(text) < 64:
                parts[text] = ids
        return ids

    def encode(self, text: str, words: dict[str, bytes], parts: dict[str, bytes]) -> bytes:
        """Ids of a text as little-endian 16-bit numbers; `words` and `parts` keep those of what was seen.

        Words with punctuation or digits are rarely seen again, but their parts are.
        """
        if not text:
            return b""
        found = []
        for word in _WORD.findall(MARK + text.replace(" ", MARK)):
            ids = words.get(word)
            if ids is None:
                ids = b"".join([self.part(part, parts) for part in self.parts(word)])
                if len(word) < 64:
                    words[word] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: np.ndarray) -> str:
        """The inverse: text of ids, without the mark put in front."""
        data = b"".join([self.spelled[i] for i in ids.tolist()])
        return data.decode(errors="replace").replace(MARK, " ")[1:]


# A run of marks belongs to the word after it; no piece has a mark behind another character.
_WORD = re.compile(f"{MARK}+[^{MARK}]*")


def _transducer(model: bytes) -> Transducer:
    held = worker_cache("transducers")
    if model not in held:
        held[model] = Transducer(model)
    return held[model]


def encode(documents: DataFrame, model: str) -> DataFrame:
    """Per row of (doc_id, text): `n_pieces`, `pieces` (the ids of the whole text) and `intact`.

    `intact` tells whether decoding gives the text again; only word marks in the
    text itself are lost, as they come back as spaces.

    `model` is the path of a SentencePiece BPE model with byte fallback and up to
    65,536 pieces; it is read on the driver. Null and empty texts have no pieces.
    """
    with open(model, "rb") as file:
        content = file.read()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(content)
        for batch in slices(batches):
            caches = [worker_cache(f"{kind} {transducer.key}") for kind in ("words", "parts")]
            texts = [text or "" for text in batch["text"].to_pylist()]
            ids = [transducer.encode(text, *caches) for text in texts]
            intact = [transducer.decode(np.frombuffer(i, "<u2")) == text for i, text in zip(ids, texts)]
            counts = np.array([len(i) // 2 for i in ids], np.int64)
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<u2").astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets), values), pa.array(intact)],
                ["doc_id", "n_pieces", "pieces", "intact"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encoded, "doc_id long, n_pieces long, pieces array<int>, intact boolean")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Per row of (doc_id, pieces): `text`. Texts come back as they were, but for word marks, which become spaces."""
    with open(model, "rb") as file:
        content = file.read()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(content)
        for batch in batches:
            texts = [transducer.decode(np.array(ids or [], np.int64)) for ids in batch["pieces"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "pieces").mapInArrow(decoded, "doc_id long, text string")
