"""Near-duplicate documents by a chosen-path join of their sets of word shingles.

1. One pass over the texts gives each document's set of shingles as a key (equal
   sets have equal keys) and a signature of minwise tokens. Copies collapse.
2. Independent trees branch the sets by minwise tokens. A node holds the sets
   that agree on the tokens chosen so far. Small nodes are compared by signature
   right away; large ones branch again by further tokens.
3. Sets whose signatures are close enough form loose groups. No pair above the
   threshold is lost between groups, as the margin is four standard deviations.
4. Inside each loose group the full sets are compared and links confirmed.

Comparing a group asks one set at a time against all, and stops when every set
outside the largest class has asked: then no pair of different classes is left
unseen, and a group of thousands of mutual copies costs a few questions instead
of all pairs. Groups too large for a task are dealt into blocks; the questions
then go to every block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import components
from adpulse.llm.folders import stored
from adpulse.llm.text import mix, slices, text_bytes, windows, words

TOKENS = 64
TREES = 12
DEPTH = 4
NODE_LIMIT = 200
GROUP_LIMIT = 1 << 20
_SEEDS = mix(np.arange(7, 7 + TOKENS, dtype=np.uint64)) | np.uint64(1)


def shingles(column: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted; a text of fewer words has its whole sequence as one."""
    found = words(*text_bytes(column), lower=True)
    hashes, at = windows(found, size)
    first = np.searchsorted(at, found.first)
    counts, sets = found.counts(), []
    for row in range(len(column)):
        if counts[row] >= size:
            sets.append(np.unique(hashes[first[row] : first[row + 1]]))
        elif counts[row]:
            whole = np.uint64(counts[row])
            for word in found.hashes[found.first[row] : found.first[row + 1]]:
                whole = mix(np.array([whole ^ word]))[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _signature(values: np.ndarray) -> bytes:
    low = np.full(TOKENS, np.iinfo(np.uint64).max)
    for a in range(0, len(values), 4096):
        low = np.minimum(low, (values[a : a + 4096] * _SEEDS[:, None]).min(axis=1))
    return (mix(low) >> np.uint64(32)).astype("<u4").tobytes()


def describe(documents: DataFrame, size: int) -> DataFrame:
    """Per row of (doc_id, text): `n_shingles`, `key` and `signature` of its set, and `text_key`."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingles(batch["text"], size)
            keys = [int(mix(s).sum(dtype=np.uint64)) if len(s) else 0 for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(np.array(keys, np.uint64).view(np.int64)),
                 pa.array([_signature(s) if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "text_key", "n_shingles", "key", "signature"])

    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(described, "doc_id long, text_key long, n_shingles long, key long, signature binary")


def _matches(numbers: np.ndarray, starts: np.ndarray, sizes: np.ndarray, asking: int, percent: int) -> np.ndarray:
    """Which sets reach the similarity to one of them; `numbers` are the sets' members, numbered, one set after the other."""
    asked = np.zeros(numbers.max() + 1, bool)
    asked[numbers[starts[asking] : starts[asking] + sizes[asking]]] = True
    common = np.add.reduceat(asked[numbers], starts, dtype=np.int64)
    return 100 * common >= percent * (sizes + sizes[asking] - common)


def link_sets(sets: list[np.ndarray], percent: int, asking: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links (by position) that connect non-empty sets exactly as all pairs of enough similarity would.

    With `asking`, only links of those sets to any of the others are looked for.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    classes = np.arange(len(sets))
    if asking is None:
        waiting = np.ones(len(sets), bool)
        while True:
            outside = waiting & (classes != np.bincount(classes).argmax())
            if not outside.any():
                break
            one = int(outside.argmax())
            waiting[one] = False
            joined = np.unique(classes[_matches(numbers, starts, sizes, one, percent)])
            classes[np.isin(classes, joined)] = joined[0]
        others = np.flatnonzero(classes != np.arange(len(sets)))
        return classes[others], others
    links = [(np.full(m.sum(), one), np.flatnonzero(m)) for one in np.flatnonzero(asking)
             for m in [_matches(numbers, starts, sizes, int(one), percent)]]
    return tuple(np.concatenate([link[k] for link in links] or [np.zeros(0, int)]) for k in (0, 1))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one `part` at a time, from rows that come sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        parts = batch["part"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if held and a < b and held[0]["part"][0].as_py() != parts[a]:
                yield pa.Table.from_batches(held)
                held = []
            if a < b:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _compare(rows: DataFrame, percent: int, read: Callable[[pa.Array], list[np.ndarray]]) -> DataFrame:
    """Links (a, b) among rows (part, key, payload, asks) of each part; where any asks, only theirs."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = [], []
        for part in _runs(batches):
            keys = part["key"].to_numpy()
            asks = part["asks"].to_numpy().astype(bool)
            _, once = np.unique(keys * 2 + asks, return_index=True)
            sets = read(part["payload"].combine_chunks().take(pa.array(once)))
            if len(sets) > 1:
                a, b = link_sets(sets, percent, asks[once] if asks.any() else None)
                left.append(keys[once][a])
                right.append(keys[once][b])
            if sum(map(len, left)) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])
                left, right = [], []
        if left:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    # Rows joined by part would keep the join's partitions, and adaptive execution may split those of a
    # large part over several tasks. Dealt by a hash of the part they are shuffled anew and stay together.
    return (rows.select("part", "key", "payload", "asks").repartition(F.xxhash64("part")).sortWithinPartitions("part")
            .mapInArrow(compared, "a long, b long"))


def link_groups(members: DataFrame, percent: int, read: Callable[[pa.Array], list[np.ndarray]],
                limit: int = GROUP_LIMIT) -> DataFrame:
    """Links that connect the members of each group as all similar pairs would.

    Members are rows (group, key, weight, payload); `read` makes sets of
    payloads. A group whose weights exceed `limit` is dealt into blocks: a few
    random members ask all blocks, which joins most of the group, and then every
    member still outside the group's largest class does.
    """
    sizes = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / limit).alias("blocks"), F.count("*").alias("count")).where("count > 1")
    members = members.join(sizes, "group")
    links = _compare(members.where("blocks = 1").select(
        F.col("group").alias("part"), "key", "payload", F.lit(False).alias("asks")), percent, read)
    large = stored(members.where("blocks > 1"), "large-groups")
    if large.isEmpty():
        return links

    def ask(asking: DataFrame) -> DataFrame:
        turns = asking.groupBy("group").agg(F.ceil(F.sum("weight") / limit).alias("turns"))
        held = (large.join(turns, "group").withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
                .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))).withColumn("asks", F.lit(False)))
        sent = (asking.join(turns, "group").withColumn("turn", F.pmod(F.xxhash64("key"), "turns"))
                .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("asks", F.lit(True)))
        columns = [F.xxhash64("group", "block", "turn").alias("part"), "key", "payload", "asks"]
        return stored(_compare(held.select(columns).union(sent.select(columns)), percent, read), "answers")

    first = ask(large.where(F.pmod(F.xxhash64("key", F.lit(1)), F.greatest(F.col("count") / 8, F.lit(1)).cast("long")) == 0))
    classed = large.join(components(first), "key", "left").withColumn("class", F.coalesce("component", "key"))
    largest = (classed.groupBy("group", "class").count().groupBy("group")
               .agg(F.max_by("class", F.struct("count", "class")).alias("largest")))
    rest = classed.join(largest, "group").where("class != largest").select(large.columns)
    return links.union(first).union(ask(rest))


def _candidates(sets: DataFrame) -> DataFrame:
    """Links between sets (key, signature) of similar signature that share a tree's node."""
    def token(number) -> F.Column:
        return F.substring("signature", number * 4 + 1, F.lit(4))

    nodes = sets.select("key", F.explode(F.array(*[
        F.xxhash64(F.lit(tree), token(F.lit(tree * TOKENS // TREES))) for tree in range(TREES)])).alias("node"))
    levels = []
    for depth in range(DEPTH):
        nodes = stored(nodes, "tree-nodes")
        sizes = nodes.groupBy("node").agg(F.count("*").alias("count"), F.sum(F.col("key").cast("decimal(38,0)")).alias("content"))
        final = sizes.where(F.col("count") > 1).where((F.col("count") <= NODE_LIMIT) | F.lit(depth == DEPTH - 1))
        # Trees often hold the same sets together; one node stands for all of them.
        levels.append(nodes.join(final.groupBy("count", "content").agg(F.min("node").alias("node")).select("node"), "node"))
        large = sizes.where(F.col("count") > NODE_LIMIT).select("node")
        if depth == DEPTH - 1 or large.isEmpty():
            break
        # One token always, and in a quarter of the nodes a second one: as many children as the threshold loses.
        chosen = F.when(F.pmod(F.col("node"), F.lit(4)) == 0, F.array(
            F.pmod(F.xxhash64("node"), F.lit(TOKENS)), F.pmod(F.xxhash64("node", F.lit(1)), F.lit(TOKENS)))).otherwise(
            F.array(F.pmod(F.xxhash64("node"), F.lit(TOKENS))))
        nodes = (nodes.join(large, "node").join(sets, "key").withColumn("number", F.explode(chosen))
                 .select("key", F.xxhash64("node", "number", token(F.col("number").cast("int"))).alias("node")))
    members = levels[0]
    for level in levels[1:]:
        members = members.union(level)
    members = members.join(sets, "key").select(
        F.col("node").alias("group"), "key", F.lit(TOKENS).alias("weight"), F.col("signature").alias("payload"))

    def read(column: pa.Array) -> list[np.ndarray]:
        tokens = np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(-1, TOKENS).astype(np.uint64)
        return list(tokens | (np.arange(TOKENS, dtype=np.uint64) << np.uint64(32)))

    # 43 of 100 between token sets is 0.6 of the tokens alike.
    return link_groups(members, 43, read)


def row_key() -> F.Column:
    """A hash of doc_id and text, equal for repeated rows only."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text"))


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80, limit: int = GROUP_LIMIT) -> DataFrame:
    """Per row of (doc_id, text): `n_shingles`, `component_id` and `kept`.

    Documents are linked when the sets of their `size`-word shingles have at
    least `percent` of 100 of their union in common (80 or more; the search is
    set for that). `component_id` is the smallest doc_id a document reaches;
    `kept` marks it. Null texts and texts without words have no shingles and stay
    alone. Repeated rows are copies of each other.
    """
    return grouped(documents, size, percent, limit).select("doc_id", "n_shingles", "component_id").withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def grouped(documents: DataFrame, size: int = 5, percent: int = 80, limit: int = GROUP_LIMIT) -> DataFrame:
    """Per row `doc_id`, `n_shingles`, `component_id`, its `row_key` and `first_key`, that of one row for each group.

    Unlike doc_ids, which can repeat or be null, the keys tell rows of different texts apart.
    """
    rows = stored(describe(documents, size), "shingle-sets")
    sets = stored(rows.where("n_shingles > 0").groupBy("key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "n_shingles", "signature")).alias("one"))
        .select("key", "one.*"), "distinct-sets")
    loose = components(_candidates(sets.select("key", "signature")))
    chosen = sets.join(loose, "key").select(
        "key", F.col("component").alias("group"), F.col("n_shingles").alias("weight"),
        F.col("doc_id").alias("own"), F.col("text_key").alias("own_text"))
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").alias("payload"))
    members = texts.join(chosen, F.col("doc_id").eqNullSafe(F.col("own")) & (F.col("text_key") == F.col("own_text"))).select("group", "key", "weight", "payload")
    links = components(link_groups(members, percent, lambda column: shingles(column, size), limit))
    own = sets.select("key", F.col("doc_id").alias("own"), F.xxhash64("doc_id", "text_key").alias("own_key"),
                      F.struct("unnamed", "doc_id", "text_key").alias("order"))
    ids = own.join(links, "key").groupBy("component").agg(
        F.min("own").alias("component_id"), F.min_by("own_key", "order").alias("first_key"))
    named = (own.join(links, "key", "left").join(ids, "component", "left")
             .select("key", F.coalesce("component_id", "own").alias("component_id"), F.coalesce("first_key", "own_key").alias("first_key")))
    rows = rows.withColumn("row_key", F.xxhash64("doc_id", "text_key"))
    columns = ["doc_id", "n_shingles", "component_id", "row_key", "first_key"]
    alone = rows.where("n_shingles = 0").withColumns({"component_id": F.col("doc_id"), "first_key": F.col("row_key")})
    return rows.where("n_shingles > 0").join(named, "key").select(columns).union(alone.select(columns))
