"""Token ids of documents in Arrow files of equal-length sequences.

Documents are encoded in order of doc_id, each followed by an end id, and their
ids laid end to end in rows of a fixed length. A file is an Arrow stream with
its index at the end; every batch but the last holds the same number of rows, so
the place of any sequence follows from its number and it is read without a copy.
Columns: `ids`, the tokens; `real`, false where the last row is padded; `last`,
true at the end of each document; `doc_ids`, the documents that end in the row.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.folders import new_folder, stored
from adpulse.llm.tasks import worker_cache
from adpulse.llm.text import prefix_hashes, slices, span_hashes, text_bytes, words

LENGTH = 2048
BATCH_ROWS = 256
FILE_BYTES = 16 << 20


def file_schema(length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.uint16(), length)), ("real", pa.list_(pa.bool_(), length)),
                      ("last", pa.list_(pa.bool_(), length)), ("doc_ids", pa.list_(pa.int64()))])


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path in it; Spark's `file:/x` is read too."""
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and path[6:7] != "/" else path)


_LETTER, _DIGIT, _APOSTROPHE, _SIGN, _OTHER = 1, 2, 3, 4, 0
_KIND = np.array([_OTHER if c > 127 or chr(c).isspace() else _LETTER if chr(c).isalpha() else _DIGIT if chr(c).isdigit()
                  else _APOSTROPHE if chr(c) == "'" else _SIGN for c in range(256)], np.uint8)


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the pieces of words between which a run of letters, a digit or signs surely ends.

    That is known between two ASCII characters of different kinds or two digits. An
    apostrophe can belong to the signs before it and to the letters after it.
    """
    found = words(data, offsets)
    kind = _KIND[data]
    before, after = kind[:-1], kind[1:]
    cut = (before != _OTHER) & (after != _OTHER) & (before != _APOSTROPHE) & ((before != after) | (before == _DIGIT))
    cut &= ~((before == _SIGN) & (after == _APOSTROPHE))
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = cut
    edge[found.ends] = False
    inner = edge.copy()
    edge[found.starts] = True
    starts = np.flatnonzero(edge)
    inner[found.ends] = True
    ends = np.flatnonzero(inner)
    return starts, ends, span_hashes(prefix_hashes(data), starts, ends)


class Encoder:
    """Ids of whole columns of texts by a tokenizers file.

    The tokenizer may split texts by the pattern below, into runs of letters, single
    digits and runs of signs. It then never joins what stands on both sides of an
    ASCII letter's end, so texts are cut there and each different piece is encoded
    once. Texts that hold one of its special tokens, and all texts under any other
    tokenizer, are encoded whole.
    """

    RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

    def __init__(self, definition: str):
        # A task has one core; threads of the library's own would only wait for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.key = hashlib.sha256(definition.encode()).hexdigest()
        model = json.loads(definition)
        self.special = [token["content"] for token in model["added_tokens"]]
        splitter = model["pre_tokenizer"] or {}
        first = (splitter.get("pretokenizers") or [splitter])[0]
        self.by_run = first.get("pattern") == {"Regex": self.RUNS} and first.get("behavior") == "Removed" and first.get("invert")

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("H", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end id, end to end, and the place behind each text."""
        column = pc.fill_null(column, "")
        whole = np.full(len(column), not self.by_run)
        for token in self.special:
            whole |= pc.match_substring(column, token, ignore_case=True).to_numpy(zero_copy_only=False)
        data, offsets = text_bytes(pc.if_else(pa.array(whole), "", column))
        starts, ends, hashes = runs(data, offsets)
        _, first, numbers = np.unique(hashes, return_index=True, return_inverse=True)
        content, cache = data.tobytes(), worker_cache(f"tokens {self.key}")
        distinct = [content[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        fresh = [piece for piece in distinct if piece not in cache]
        cache.update(zip(fresh, self._ids([piece.decode() for piece in fresh])))
        # What a text consists of, by number: its pieces or the whole of it, and the end id.
        known = [cache[piece] for piece in distinct]
        rows = np.flatnonzero(whole)
        known += [*self._ids(column.take(pa.array(rows)).to_pylist()), array("H", [end_id]).tobytes()]
        order = np.concatenate([numbers, len(distinct) + np.arange(len(rows)), np.full(len(column), len(known) - 1)])
        of_row = np.concatenate([np.searchsorted(offsets, starts, side="right") - 1, rows, np.arange(len(column))])
        order = order[np.argsort(of_row, kind="stable")]
        lengths = np.fromiter(map(len, known), np.int64, len(known)) // 2
        places = np.cumsum(lengths) - lengths
        sizes = lengths[order]
        ends = np.cumsum(sizes)
        ids = np.frombuffer(b"".join(known), np.uint16)[np.arange(ends[-1]) - np.repeat(ends - sizes - places[order], sizes)]
        return ids, ends[order == len(known) - 1]


class _Rows:
    """Cuts a growing run of ids into batches of full rows."""

    def __init__(self, length: int):
        self.length, self.ids, self.ends, self.docs, self.held = length, [], [], [], 0

    def add(self, doc_ids: list[int | None], ids: np.ndarray, ends: np.ndarray) -> None:
        """Take in the ids of documents that end at `ends`."""
        self.ids.append(ids.tobytes())
        self.ends += (ends + self.held).tolist()
        self.docs += doc_ids
        self.held += len(ids)

    def take(self, everything: bool = False) -> Iterator[pa.RecordBatch]:
        """Batches of BATCH_ROWS rows; with `everything` the rest too, padded to whole rows."""
        size = self.length * BATCH_ROWS
        if not self.held or self.held < size and not everything:
            return
        ids = np.frombuffer(b"".join(self.ids), "<u2")
        ends = np.array(self.ends, np.int64)
        cut = 0
        while len(ids) - cut >= size or everything and cut < len(ids):
            some = ids[cut : cut + size]
            rows = -(-len(some) // self.length)
            here = slice(*np.searchsorted(ends, [cut, cut + len(some)], side="right"))
            values, real, last = np.zeros(rows * self.length, np.uint16), np.zeros(rows * self.length, bool), np.zeros(rows * self.length, bool)
            values[: len(some)], real[: len(some)], last[ends[here] - 1 - cut] = some, True, True
            offsets = np.searchsorted(ends[here] - 1 - cut, np.arange(rows + 1) * self.length).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(pa.FixedSizeListArray.from_arrays(pa.array(v), self.length) for v in (values, real, last)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(self.docs[here], pa.int64()))],
                schema=file_schema(self.length))
            cut += len(some)
        left = int(np.searchsorted(ends, cut, side="right"))
        self.ids, self.held = [ids[cut:].tobytes()], len(ids) - cut
        self.ends, self.docs = (ends[left:] - cut).tolist(), self.docs[left:]


def write_tokens(documents: DataFrame, tokenizer: str, end_id: int, folder: str | None = None,
                 length: int = LENGTH) -> DataFrame:
    """Write the ids of every row of (doc_id, text); returns the files: `number`, `path`, `tokens`.

    `tokenizer` is the path of a tokenizers file with up to 65,536 ids. Null texts have only the end id. Files are in order of `number`, and
    their documents in order of doc_id (then of a hash of the text). `folder` must
    be one that all executors reach, by default a new one in the shared folder. A
    task that runs again writes a file of another name; only the files returned
    count.
    """
    folder = folder or new_folder(documents.sparkSession, "token-files")
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    count = rows.agg(F.ceil(F.sum(F.octet_length("text") + 1) / FILE_BYTES)).first()[0] or 1
    ranges = rows.repartitionByRange(int(count), "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = worker_cache("encoders")
        if definition not in held:
            held[definition] = Encoder(definition)
        out, total, path, system = None, 0, f"{folder}/{uuid.uuid4().hex}.arrow", None
        waiting = _Rows(length)
        for batch in slices(batches):
            ids, ends = held[definition].encode(batch["text"], end_id)
            total += len(ids)
            waiting.add(batch["doc_id"].to_pylist(), ids, ends)
            if out is None:
                system, local = _open(folder)
                system.create_dir(local, recursive=True)
                out = system.open_output_stream(f"{local}/{path.rsplit('/', 1)[1]}")
                writer = pa.ipc.new_file(out, file_schema(length))
            for rows in waiting.take():
                writer.write_batch(rows)
        if out is not None:
            for rows in waiting.take(everything=True):
                writer.write_batch(rows)
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"number": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                              "path": [path], "tokens": pa.array([total], pa.int64())})

    return stored(ranges.mapInArrow(written, "number int, path string, tokens long"), "token-file-list")


def read_documents(files: DataFrame) -> DataFrame:
    """Read the documents back: `doc_id`, `start` (ids before it in all files), `n_tokens` and `ids_crc32`.

    The checksum is over the ids as little-endian 32-bit numbers.
    """
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((row["path"], row["start"]) for batch in batches for row in batch.to_pylist()):
            system, local = _open(path)
            with system.open_input_file(local) as source:
                file, rest = pa.ipc.open_file(source), np.zeros(0, np.uint16)
                for number in range(file.num_record_batches):
                    batch = file.get_batch(number)
                    real = batch["real"].flatten().to_numpy(zero_copy_only=False)
                    last = np.flatnonzero(batch["last"].flatten().to_numpy(zero_copy_only=False))
                    ids = np.concatenate([rest, batch["ids"].flatten().to_numpy()[real]])
                    ends = last + 1 + len(rest)
                    begins = np.concatenate([[0], ends])[:-1]
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(begins.tolist(), ends.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_ids"].flatten(), pa.array(begins + start), pa.array(ends - begins), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])
                    done = int(ends[-1]) if len(ends) else 0
                    rest, start = ids[done:].copy(), start + done

    return (files.select("path", "start").repartition(F.col("path"))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def sequences(path: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and their mask by batches of equal-length rows; from a local file the ids are views of its pages, not copies."""
    system, local = _open(path)
    file = pa.memory_map(local) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(local)
    reader = pa.ipc.open_file(file)
    for number in range(reader.num_record_batches):
        batch = reader.get_batch(number)
        length = batch.schema.field("ids").type.list_size
        yield (batch["ids"].flatten().to_numpy().reshape(-1, length),
               batch["real"].flatten().to_numpy(zero_copy_only=False).reshape(-1, length))
