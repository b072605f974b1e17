"""Compressing vectors to a few bytes with codebooks fitted by dual-tree Lloyd rounds.

A vector's components become integers, so every result is exact, and it is cut
into parts; each part position has a codebook, and a part's code is the number of
its nearest entry.  Vectors lie in chunks.  A chunk holds a tree over its parts for
each position: an ordering whose halves, quarters and so on are the nodes, with
their bounding boxes and sums.  In a round these trees descend together with one
over the entries.  Bounds on the distance between two nodes rule out entries, a
node left with one entry is assigned whole by its sum, and only the parts of leaves
that stay uncertain are compared one by one.

Orderings are written once and read in each round.  The driver sees only the
codebooks and the entries' sums, whose number is fixed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.llm.tables import read
from tickstack.session import fresh_path

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
LEAF = 32
#: Integer components stay below this, so squared distances of up to 32 components a part fit 64 bits.
LARGEST = 1 << 28


def _depth(size: int, leaf: int) -> int:
    """How often ``size`` points can be halved with at least ``leaf`` in each node."""
    return max(0, (size // leaf).bit_length() - 1)


def _bounds(size: int, depth: int) -> np.ndarray:
    """Where the nodes of a depth begin and end in the ordering."""
    return size * np.arange((1 << depth) + 1) >> depth


def halved_order(points: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """An ordering whose halves, down to ``leaf`` points, part each node at the median of its widest side."""
    order = np.arange(len(points))
    for depth in range(1, _depth(len(points), leaf) + 1):
        bounds = _bounds(len(points), depth)
        for start, middle, stop in zip(bounds[:-2:2], bounds[1::2], bounds[2::2]):
            own = points[order[start:stop]]
            side = own[:, np.ptp(own, axis=0).argmax()]
            order[start:stop] = order[start:stop][np.argpartition(side, middle - start)]
    return order


class Tree:
    """Bounding boxes and sums of the nodes of every depth over points in a halved order."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.points, self.depth = points, _depth(len(points), leaf)
        self.bounds = [_bounds(len(points), d) for d in range(self.depth + 1)]
        starts = self.bounds[-1][:-1]
        self.low, self.high = [np.minimum.reduceat(points, starts)], [np.maximum.reduceat(points, starts)]
        self.sums = [np.add.reduceat(points, starts)]
        for _ in range(self.depth):
            for levels, joined in ((self.low, np.minimum), (self.high, np.maximum), (self.sums, np.add)):
                levels.insert(0, joined(levels[0][::2], levels[0][1::2]))


def _children(nodes: np.ndarray) -> np.ndarray:
    return (2 * nodes[:, None] + np.arange(2)).ravel()


def _candidates(tree: Tree, entries: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Descend both trees together: the depth reached, and pairs of a node there and an entry in its reach."""
    order = halved_order(entries, 1)
    groups = Tree(entries[order], 1)
    depth, node, group = 0, np.zeros(1, np.int64), np.zeros(1, np.int64)
    for level in range(groups.depth + 1):
        low, high = tree.low[depth][node], tree.high[depth][node]
        group_low, group_high = groups.low[level][group], groups.high[level][group]
        near = (np.maximum(0, np.maximum(group_low - high, low - group_high)) ** 2).sum(axis=1)
        far = (np.maximum(group_high - low, high - group_low) ** 2).sum(axis=1)
        reach = np.full(1 << depth, np.iinfo(np.int64).max)
        np.minimum.at(reach, node, far)
        node, group = node[near <= reach[node]], group[near <= reach[node]]
        if level < groups.depth:
            node, group = np.repeat(node, 2), _children(group)
            if depth < tree.depth:
                depth, node, group = depth + 1, _children(node), np.repeat(group, 2)
    first, size = groups.bounds[-1][group], np.diff(groups.bounds[-1])[group]
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return depth, np.repeat(node, size), order[np.repeat(first, size) + place]


def _beaten(low: np.ndarray, high: np.ndarray, node: np.ndarray, entry: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Pairs whose entry is nowhere in the node's box the nearest: the node's likeliest entry wins even in the
    corner that suits the other best, or equals it there and comes first."""
    own, low, high = entries[entry], low[node], high[node]
    far = (np.maximum(own - low, high - own) ** 2).sum(axis=1)
    order = np.lexsort((entry, far, node))
    nodes, first = np.unique(node[order], return_index=True)
    likeliest = entry[order[first]][np.searchsorted(nodes, node)]
    rival = entries[likeliest]
    corner = np.where(own > rival, high, low)
    ahead = ((corner - own) ** 2).sum(axis=1) - ((corner - rival) ** 2).sum(axis=1)
    return (ahead > 0) | (ahead == 0) & (likeliest < entry)


def assign(tree: Tree, entries: np.ndarray) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Every point's nearest entry, the first of equally near ones.

    Returns nodes assigned whole as (depth, nodes, entries), then the numbers of
    all other points and their entries.
    """
    whole = []
    depth, node, entry = _candidates(tree, entries)
    while True:
        kept = ~_beaten(tree.low[depth], tree.high[depth], node, entry, entries)
        node, entry = node[kept], entry[kept]
        alone = np.bincount(node, minlength=1 << depth)[node] == 1
        whole.append((depth, node[alone], entry[alone]))
        node, entry = node[~alone], entry[~alone]
        if depth == tree.depth or not len(node):
            break
        depth, node, entry = depth + 1, _children(node), np.repeat(entry, 2)
    sizes = np.diff(tree.bounds[depth])
    nearest = np.full(len(tree.points), np.iinfo(np.int64).max)
    found = np.full(len(tree.points), -1)
    for number in np.unique(entry):
        close = np.zeros(len(sizes), bool)
        close[node[entry == number]] = True
        own = np.flatnonzero(np.repeat(close, sizes))
        distance = ((tree.points[own] - entries[number]) ** 2).sum(axis=1)
        nearer = distance < nearest[own]
        nearest[own[nearer]], found[own[nearer]] = distance[nearer], number
    open_ = np.flatnonzero(found >= 0)
    return whole, open_, found[open_]


def entry_sums(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, the sum and the number of the points nearest to it."""
    sums, times = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
    whole, points, found = assign(tree, entries)
    for depth, node, entry in whole:
        np.add.at(sums, entry, tree.sums[depth][node])
        np.add.at(times, entry, np.diff(tree.bounds[depth])[node])
    np.add.at(sums, found, tree.points[points])
    return sums, times + np.bincount(found, minlength=len(entries))


def entry_numbers(tree: Tree, entries: np.ndarray) -> np.ndarray:
    """Each point's nearest entry."""
    out = np.empty(len(tree.points), np.int64)
    whole, points, found = assign(tree, entries)
    for depth, node, entry in whole:
        for start, stop, number in zip(tree.bounds[depth][node], tree.bounds[depth][node + 1], entry):
            out[start:stop] = number
    out[points] = found
    return out


def _integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    scaled = np.floor(vectors.astype(np.float64) * scale)
    if len(scaled) and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"vector components reach beyond {LARGEST / scale}")
    return scaled.astype(np.int64)


def _order_chunks(batches, parts: int, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = batch.num_rows
        if size:
            values = _integers(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(size, -1), scale)
            orders = np.stack([halved_order(part) for part in np.split(values, parts, axis=1)])
            carried = [pa.ListArray.from_arrays([0, size], column) for column in batch.columns[1:]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([values.astype("<i4").tobytes()]), pa.array([orders.astype("<i4").tobytes()]), *carried],
                names=["integers", "orders", *batch.schema.names[1:]])


def _trees(batches, parts: int) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray, list[Tree]]]:
    """Each chunk's batch and row with its vectors, its orderings and its trees."""
    for batch in batches:
        for row in range(batch.num_rows):
            orders = np.frombuffer(batch.column(1)[row].as_py(), "<i4").reshape(parts, -1)
            values = np.frombuffer(batch.column(0)[row].as_py(), "<i4").astype(np.int64).reshape(orders.shape[1], -1)
            yield batch, row, values, orders, [Tree(part[order]) for part, order in
                                               zip(np.split(values, parts, axis=1), orders)]


def _round_sums(batches, codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's sums, one row for each part, entry and position, and counts (position -1)."""
    parts, entries, width = codebooks.shape
    sums, times = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries, 1), np.int64)
    for *_, trees in _trees(batches, parts):
        for part, tree in enumerate(trees):
            more, count = entry_sums(tree, codebooks[part])
            sums[part] += more
            times[part, :, 0] += count
    both = np.concatenate([times, sums], axis=2)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(both.size)), pa.array(both.ravel())], names=["place", "total"])


def _encode_chunks(batches, codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    parts = len(codebooks)
    for batch, row, values, orders, trees in _trees(batches, parts):
        numbers, errors = np.empty((len(values), parts), np.uint8), np.zeros(len(values), np.int64)
        for part, (tree, order) in enumerate(zip(trees, orders)):
            found = entry_numbers(tree, codebooks[part])
            numbers[order, part] = found
            errors[order] += ((tree.points - codebooks[part][found]) ** 2).sum(axis=1)
        carried = [column.slice(row, 1).flatten() for column in batch.columns[2:]]
        yield pa.RecordBatch.from_arrays([*carried, pa.array([n.tobytes().hex() for n in numbers]), pa.array(errors)],
                                         names=[*batch.schema.names[2:], "code", "error"])


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is present, not empty, and holds only finite numbers."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.coalesce(finite & (F.size(column) > 0), F.lit(False)))


def fit_codebooks(chunks: DataFrame, codebooks: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Lloyd rounds from the given entries; means are rounded down, and an entry without parts stays."""
    parts, entries, width = codebooks.shape
    for _ in range(rounds):
        now = codebooks
        totals = (chunks.select("integers", "orders")
                  .mapInArrow(lambda batches, now=now: _round_sums(batches, now), "place long, total long")
                  .groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
        both = np.zeros(parts * entries * (width + 1), object)
        for place, total in totals:
            both[place] = int(total)
        both = both.reshape(parts, entries, width + 1)
        used = both[:, :, 0] > 0
        codebooks = codebooks.copy()
        codebooks[used] = (both[used][:, 1:] // both[used][:, :1]).astype(np.int64)
    return codebooks


def compress_vectors(vectors: DataFrame, carried: tuple[str, ...] = (), parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of the vectors in ``vectors`` (``vec_id``, ``embedding``), and the codebooks, as (part, entry, position).

    A component x counts as floor(``scale`` * x).  Codebooks start as the parts of
    the ``entries`` (at most 256) smallest ids' vectors.  Returned rows have
    ``vec_id``, the ``carried`` columns, ``code`` (two hex digits a part) and
    ``error``, the squared distance to the entries that the code names.

    Vectors that are NULL, empty or hold a NULL or non-finite component are left
    out, and so are those of another length than the smallest id's.  With fewer
    vectors than ``entries`` there are that many entries, with none no rows.  NULL
    ids come last, repeated rows are each encoded, and other columns are ignored.
    Components beyond ``LARGEST / scale`` raise an error.
    """
    spark = vectors.sparkSession
    kept = usable_vectors(vectors).select("embedding", "vec_id", *carried)
    first = F.struct(F.col("vec_id").isNull(), "vec_id", "embedding")
    width = kept.agg(F.min_by(F.size("embedding"), first)).first()[0] or parts
    if width % parts:
        raise ValueError(f"vectors of {width} components have no {parts} equal parts")
    kept = kept.filter(F.size("embedding") == width)
    start = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    begin = _integers(np.array([r.embedding for r in start], float).reshape(len(start), width), scale)
    codebooks = begin.reshape(len(start), parts, width // parts).transpose(1, 0, 2)

    types = {f.name: f.dataType.simpleString() for f in kept.schema.fields[1:]}
    path = fresh_path(spark, "vector-trees")
    (kept.mapInArrow(lambda batches: _order_chunks(batches, parts, scale),
                     "integers binary, orders binary, " + ", ".join(f"`{c}` array<{t}>" for c, t in types.items()))
     .write.parquet(path))
    chunks = spark.read.parquet(path)
    codebooks = fit_codebooks(chunks, codebooks, rounds if len(start) else 0)
    codes = chunks.mapInArrow(lambda batches: _encode_chunks(batches, codebooks),
                              ", ".join(f"`{c}` {t}" for c, t in types.items()) + ", code string, error long")
    return codes, codebooks


def codebooks_sha256(codebooks: np.ndarray) -> str:
    """Hash of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings as eight-byte codes, with their own errors and those summed over each label."""
    codes, codebooks = compress_vectors(read(spark, data_dir, "embeddings"), ("label",))
    path = fresh_path(spark, "vector-codes")
    codes.write.parquet(path)
    codes = spark.read.schema(codes.schema).parquet(path)
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("same")), "left")
            .select("vec_id", "code", "error", "label_error", F.lit(codebooks_sha256(codebooks)).alias("codebooks_sha256")))
