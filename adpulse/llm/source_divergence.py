"""How the sources of a language differ in the terms they use, in exact whole numbers.

Two sources are compared by a sum over all terms the language keeps. Most sources
lack most terms, so the sum is taken as if no source had any, and then corrected
where one of the two has a term, and once more where both have it. The last kind
of correction is read off a tree: each term is a path of the sources that have
it, in order, with their shares. Terms with the same beginning share its nodes, so
a node and each node above it are worked out once, however many terms pass.

Tasks read paths in sorted order and hold only the branch they are on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.folders import stored
from adpulse.llm.text import slices, text_bytes

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
_SUMS_HELD = 1 << 24

_BYTES = np.arange(256, dtype=np.uint8)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
# Terms are runs of A-Z, a-z and everything beyond ASCII.
_IN_TERM = _CAPITAL | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
_LOWER = _BYTES + np.uint8(32) * _CAPITAL


def terms(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of a column of texts, A-Z in lower case, and the row of each."""
    data, offsets = text_bytes(column)
    inside = np.concatenate([[False], _IN_TERM[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    # Without what lies between them, terms stand end to end, as an Arrow column holds them.
    bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    letters = pa.py_buffer(_LOWER[data[inside[1:-1]]].tobytes())
    return (pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds.tobytes()), letters),
            np.searchsorted(offsets, starts, side="right") - 1)


def term_counts(documents: DataFrame) -> DataFrame:
    """Per language, source and term: `count` occurrences in so many `documents`; null language and source are ''."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, rows = terms(batch["text"])
            if not len(found):
                continue
            coded = found.dictionary_encode()
            number = len(coded.dictionary)
            groups: dict[tuple[str, str], int] = {}
            group = np.array([groups.setdefault(key, len(groups)) for key in
                              zip(batch["lang"].to_pylist(), batch["source"].to_pylist())])
            in_rows, times = np.unique(rows * number + coded.indices.to_numpy(), return_counts=True)
            keys, where = np.unique(group[in_rows // number] * number + in_rows % number, return_inverse=True)
            names = [pa.array([key[k] for key in groups]).take(pa.array(keys // number)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*names, coded.dictionary.take(pa.array(keys % number)),
                 pa.array(np.bincount(where, times).astype(np.int64)), pa.array(np.bincount(where))],
                ["lang", "source", "term", "count", "documents"])

    columns = [F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")]
    rows = documents.select(columns).mapInArrow(
        counted, "lang string, source string, term string, count long, documents long")
    return rows.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def share(count: Column, size: Column, kept: Column) -> Column:
    """Billionths of a group's terms that are this one, smoothed and rounded down, plus 1."""
    count, size, kept = (value.cast("decimal(28,0)") for value in (count, size, kept))
    return F.call_function("div", (count + 2) * F.lit(1_000_000_000).cast("decimal(10,0)"), size + 2 * kept) + 1


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_corrections(paths: DataFrame) -> DataFrame:
    """What terms that two sources both have add to their sum: `lang`, `a`, `b`, `value`, in parts to be added up.

    `paths` are distinct (lang, path, times); a path is an array of (number, p, p0):
    a source, its share of the terms, and its share of a term that it lacks.
    """
    def f(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branch, passing, lang = np.zeros((0, 3), np.int64), [], None
        sums: dict[int, np.ndarray] = {}

        def close(depth: int) -> None:
            """Leave the branch down to a depth: all terms that pass these nodes are known now."""
            while len(passing) > depth:
                times = passing.pop()
                if passing:
                    passing[-1] += times
                    (number, p, p0), above = branch[len(passing)], branch[: len(passing)]
                    value = f(p, above[:, 1]) - f(p, above[:, 2]) - f(p0, above[:, 1]) + f(p0, above[:, 2])
                    held = sums.get(int(number), np.zeros(0, np.int64))
                    if len(held) < number:
                        held = sums[int(number)] = np.pad(held, (0, int(number) - len(held)))
                    held[above[:, 0]] += times * value

        def results() -> Iterator[pa.RecordBatch]:
            for number, held in sums.items():
                others = np.flatnonzero(held)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(others), pa.string()), pa.array(np.full(len(others), number)), pa.array(others),
                     pa.array(held[others])], ["lang", "a", "b", "value"])
            sums.clear()

        for batch in batches:
            bounds = batch["path"].offsets.to_numpy()
            nodes = np.stack([part.to_numpy() for part in batch["path"].values.flatten()], axis=1).astype(np.int64)
            for row, (name, times) in enumerate(zip(batch["lang"].to_pylist(), batch["times"].to_pylist())):
                path = nodes[bounds[row] : bounds[row + 1]]
                if name != lang:
                    close(0)
                    yield from results()
                    lang, branch = name, branch[:0]
                both = min(len(path), len(branch))
                differing = np.flatnonzero((path[:both] != branch[:both]).any(axis=1))
                common = int(differing[0]) if len(differing) else both
                close(common)
                branch = path
                passing += [0] * (len(path) - common)
                passing[-1] += times
                if sum(map(len, sums.values())) > _SUMS_HELD:
                    yield from results()
        close(0)
        yield from results()

    ordered = paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    return ordered.mapInArrow(walked, "lang string, a long, b long, value long")


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How the sources of each language differ, from rows of (text, lang, source); null counts as ''.

    Rows are `lang`, `source`, `part`, `item`, `value` and `rank` (from 1, by value
    downwards, then item). In part `pair` the item is another source of the language
    and the value sums (p - q)**2 // (p + q) over all terms that at least
    `least_documents` of the language's documents have, p and q being the sources'
    shares of the term. In part `term` items are the `top` terms that set the source
    most apart from its language, by the same measure. Sources without any term are
    compared like others; a language without kept terms has pairs of value 0.

    A language's sources are compared pair by pair, so the result grows with the
    square of their number, not with the documents.
    """
    per_term = Window.partitionBy("lang", "term")
    cells = stored(term_counts(documents).withColumns({
        "found": F.sum("documents").over(per_term), "all": F.sum("count").over(per_term),
        "first": (F.col("source") == F.min("source").over(per_term)).cast("long")})
        .where(F.col("found") >= least_documents).drop("documents", "found"), "term-cells")

    sizes = cells.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    languages = cells.groupBy("lang").agg(F.sum("first").alias("kept"), F.sum("count").alias("lang_size"))
    zero = F.lit(0).cast("long")
    groups = (documents.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"))
              .distinct().join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
              .fillna(0, ["size", "kept", "lang_size"])
              .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1))
    groups = stored(groups.withColumn("p0", F.when(F.col("kept") > 0, share(zero, F.col("size"), F.col("kept"))).otherwise(1)), "sources")
    cells = stored(cells.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "number", "p0", share(F.col("count"), F.col("size"), F.col("kept")).alias("p"),
        share(F.col("all"), F.col("lang_size"), F.col("kept")).alias("q")), "term-shares")

    one, other = (groups.select("lang", *[F.col(name).alias(f"{name}_{side}") for name in ("number", "source", "p0")], "kept")
                  for side in "ab")
    pairs = one.join(other.drop("kept"), "lang").where("number_a > number_b")
    none = difference(F.col("p0_a"), F.col("p0_b"))
    without = pairs.select("lang", F.col("number_a").alias("a"), F.col("number_b").alias("b"), (F.col("kept") * none).alias("value"))
    # A source with a term against each other one, as if that lacked it; equal shares are taken together.
    having = cells.groupBy("lang", "number", "p0", "p").agg(F.count("*").alias("times"))
    against = groups.select("lang", F.col("number").alias("other"), F.col("p0").alias("other_p0"))
    single = having.join(against, "lang").where("number != other").select(
        "lang", F.greatest("number", "other").alias("a"), F.least("number", "other").alias("b"),
        (F.col("times") * (difference(F.col("p"), F.col("other_p0")) - difference(F.col("p0"), F.col("other_p0")))).alias("value"))
    paths = (cells.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("number", "p", "p0"))).alias("path"))
             .groupBy("lang", "path").agg(F.count("*").alias("times")))
    sums = stored(without.union(single).union(_pair_corrections(paths)).groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value")), "source-pairs")

    names = groups.select("lang", F.col("number").alias("a"), F.col("source").alias("source"))
    items = groups.select("lang", F.col("number").alias("b"), F.col("source").alias("item"))
    both = sums.union(sums.select("lang", "b", "a", "value")).join(names, ["lang", "a"]).join(items, ["lang", "b"])
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = both.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(by_value))
    typical = (cells.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                           difference(F.col("p"), F.col("q")).alias("value"))
               .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top))
    return ranked.union(typical)
