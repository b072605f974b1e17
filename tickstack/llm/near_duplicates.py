"""Near-duplicate documents by a chosen-path similarity join over shingle sets.

1. Every text becomes its set of distinct five-word shingles and a sketch of
   minwise hashes.  Texts with equal sets are one class with one representative.
2. Several independent trees branch the representatives by chosen sketch values.
   Two sets with similarity s share a value with probability s, so similar ones
   stay together on some path of nearly every tree.  A small node is compared
   exhaustively on sketches, a large one branches on, and a node that stays large
   after many equal values is kept together as it is.
3. What any node keeps together forms a group, in which links are decided on the
   full shingle sets.  Large groups are split into blocks, and every pair of
   blocks is compared by a task of its own, so memory stays bounded and no link
   is lost.  Tasks return spanning links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.llm.components import connected_components
from tickstack.llm.shingles import mix, shingle_set, word_hashes
from tickstack.llm.tables import by_shuffle, read
from tickstack.session import fresh_path

SIMILARITY = 75  # percent of the union
SKETCH = 64
TREES, BRANCHES = 6, 2
#: Values chosen in a row below a node that is too large, before its size is looked at again.
DEPTHS = (2,)
SMALL_NODE = 64
#: Sketches agree less than this in 1 of 10^6 pairs of similarity 0.75.
LEAST_AGREEMENT = 0.48
BLOCK_DOCS = 1000
#: Size of the bitmap by which texts that take no part stay out of the join: 8 MB at any number of documents.
BITMAP_BITS = 1 << 26

_SEEDS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the shingles' hashes under each of ``SKETCH`` functions."""
    out = np.empty(SKETCH, np.uint32)
    for i, seed in enumerate(_SEEDS):
        out[i] = (((shingles ^ seed) * (seed | np.uint64(1))) >> np.uint64(32)).min()
    return out


def chosen_children(node: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Keys of the ``BRANCHES`` children a set goes to from each of its nodes, shape (nodes, BRANCHES).

    The node alone chooses which sketch values are looked at, so all its sets
    look at the same ones.
    """
    out = np.empty((len(node), BRANCHES), np.uint64)
    rows = np.arange(len(node))
    first = mix(node ^ np.uint64(0x5851F42D4C957F2D))
    for branch in range(BRANCHES):
        at = (first + np.uint64(branch) * (((first >> np.uint64(32)) % np.uint64(SKETCH - 1)) + np.uint64(1))) % np.uint64(SKETCH)
        out[:, branch] = mix(mix(node + np.uint64(branch + 1)) + at * np.uint64(1 << 32) + sketches[rows, at.astype(np.int64)])
    return out


def _fingerprints(batches) -> Iterator[pa.RecordBatch]:
    roots = mix(np.arange(TREES, dtype=np.uint64) + np.uint64(77))
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            shingles = shingle_set(word_hashes(text.as_py()))
            if not len(shingles):
                rows.append((doc_id, 0, None, None, None, None))
                continue
            values = sketch(shingles)
            nodes = np.unique(chosen_children(roots, np.broadcast_to(values, (TREES, SKETCH))))
            whole = [int(mix(shingles + np.uint64(seed)).sum(dtype=np.uint64).view(np.int64)) for seed in (1, 2)]
            rows.append((doc_id, len(shingles), *whole, values.tobytes(), nodes.view(np.int64).tolist()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(),
                                                          pa.list_(pa.int64())))],
            names=["doc_id", "n_shingles", "key_1", "key_2", "sketch", "nodes"]) if rows else batch.slice(0, 0)


def _branch(batches, depth: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        doc = batch.column(1).to_numpy(zero_copy_only=False)
        values = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(len(node), SKETCH)
        row = np.arange(len(node))
        for _ in range(depth):
            node, row = chosen_children(node, values[row]).ravel(), np.repeat(row, BRANCHES)
        yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), pa.array(doc[row])], names=["node", "doc_id"])


def _compare_nodes(batches) -> Iterator[pa.RecordBatch]:
    """Spanning links of the sets that agree in each node; rows arrive sorted by node."""
    held_node = held_doc = None
    for batch in batches:
        node = batch.column(0).to_numpy(zero_copy_only=False)
        doc = batch.column(1).to_numpy(zero_copy_only=False)
        values = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(len(node), SKETCH)
        if held_node is not None:
            node, doc = np.concatenate([held_node, node]), np.concatenate([held_doc, doc])
            values = np.concatenate([held_values, values])
        cuts = [0, *(np.flatnonzero(node[1:] != node[:-1]) + 1).tolist()]
        yield _agreeing(doc, values, list(zip(cuts, cuts[1:])))
        held_node, held_doc, held_values = node[cuts[-1]:], doc[cuts[-1]:], values[cuts[-1]:]
    if held_node is not None:
        yield _agreeing(held_doc, held_values, [(0, len(held_doc))])


def _agreeing(doc: np.ndarray, values: np.ndarray, nodes: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = [], []
    for low, high in nodes:
        waiting = np.arange(low, high)
        while len(waiting) > 1:
            queue, waiting = [waiting[0]], waiting[1:]
            while queue and len(waiting):
                i = queue.pop()
                alike = (values[waiting] == values[i]).mean(axis=1) >= LEAST_AGREEMENT
                near, waiting = waiting[alike], waiting[~alike]
                a.append(np.full(len(near), doc[i]))
                b.append(doc[near])
                queue.extend(near.tolist())
    empty = np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([empty, *a])), pa.array(np.concatenate([empty, *b]))],
                                      names=["a", "b"])


def candidate_links(classes: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) that keep all similar sets of ``classes`` connected.

    ``classes`` has ``doc_id``, ``sketch`` and the sets' first ``nodes``.
    """
    spark = classes.sparkSession
    sketches = classes.select("doc_id", "sketch")
    placed = classes.select(F.explode("nodes").alias("node"), "doc_id")
    links = []
    for depth in (*DEPTHS, None):
        sizes = placed.groupBy("node").agg(F.count("*").alias("size"), F.min("doc_id").alias("least")).filter("size > 1")
        sized = placed.join(by_shuffle(sizes), "node")
        path = fresh_path(spark, "nodes")
        sized.withColumn("large", F.col("size") > SMALL_NODE).write.partitionBy("large").parquet(path)
        sized = spark.read.schema("node long, doc_id long, size long, least long, large boolean").parquet(path)
        small = (sized.filter("not large").join(by_shuffle(sketches), "doc_id").select("node", "doc_id", "sketch")
                 .repartition("node").sortWithinPartitions("node"))
        links.append(small.mapInArrow(_compare_nodes, "a long, b long"))
        large = sized.filter("large")
        if large.isEmpty():
            break
        if depth is None:
            links.append(large.select(F.col("doc_id").alias("a"), F.col("least").alias("b")))
        else:
            placed = (large.join(by_shuffle(sketches), "doc_id").select("node", "doc_id", "sketch")
                      .mapInArrow(lambda batches, depth=depth: _branch(batches, depth), "node long, doc_id long"))
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out


def spanning_links(sets: list[np.ndarray], percent: int = SIMILARITY) -> list[tuple[int, int]]:
    """Links (set, found set) that connect all sets whose exact similarity chains reach each other."""
    sizes = np.array([len(s) for s in sets])
    tokens = np.concatenate(sets)
    _, tokens = np.unique(tokens, return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(int(tokens.max()) + 1, np.int64)
    waiting = np.arange(len(sets))
    links = []
    while len(waiting):
        queue, waiting = [int(waiting[0])], waiting[1:]
        while queue and len(waiting):
            i = queue.pop()
            own = tokens[starts[i]:starts[i + 1]]
            marked[own] = 1
            fits = waiting[(100 * np.minimum(sizes[waiting], sizes[i]) >= percent * np.maximum(sizes[waiting], sizes[i]))]
            shared = np.array([marked[tokens[starts[j]:starts[j + 1]]].sum() for j in fits], np.int64)
            marked[own] = 0
            near = fits[100 * shared >= percent * (sizes[fits] + sizes[i] - shared)] if len(fits) else fits
            links.extend((i, int(j)) for j in near)
            queue.extend(near.tolist())
            waiting = np.setdiff1d(waiting, near, assume_unique=True)
    return links


def _exact_links(group: pd.DataFrame) -> pd.DataFrame:
    docs = group["doc_id"].to_numpy()
    links = spanning_links([shingle_set(word_hashes(t)) for t in group["text"]])
    return pd.DataFrame({"a": [docs[i] for i, _ in links], "b": [docs[j] for _, j in links]}, dtype="int64")


def only_members(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and few others, found without moving a text.

    A hashed bitmap of the ids goes to every task.  Its size is fixed; the more ids
    there are, the more other rows pass, which a join removes.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP_BITS))
    filled = (ids.select((place + 1).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for bucket, bits in filled:
        bitmap[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def among(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (at & 7) & 1).astype(bool))

    return docs.filter(among(place))


def exact_links(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between the texts of each group of ``groups`` (``id``, ``component``), decided on full sets."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    pairs = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                                  lambda other: F.struct(F.least(other, own), F.greatest(other, own))))
    members = groups.join(by_shuffle(sizes), "component").select(F.col("id").alias("doc_id"), "component", pairs.alias("pair"))
    texts = only_members(docs.select("doc_id", "text"), groups.select(F.col("id").alias("doc_id")))
    return (texts.join(by_shuffle(members), "doc_id").groupBy("component", "pair")
            .applyInPandas(lambda group: _exact_links(group), "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near duplicates of every row of ``docs`` (``doc_id``, ``text``).

    Two texts are linked if their sets of distinct five-word shingles share at
    least 75% of their union; a text with fewer words has its whole sequence as
    its only shingle.  A group is what links connect: ``component_id`` is its
    smallest ``doc_id``, whose row has ``kept``.

    A NULL, empty or blank text has no shingles and is linked with nothing; so is
    a row with a NULL ``doc_id``, which is kept.  Repeated rows get equal results.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "fingerprints")
    (docs.select("doc_id", "text")
     .mapInArrow(_fingerprints, "doc_id long, n_shingles long, key_1 long, key_2 long, sketch binary, nodes array<long>")
     .write.parquet(path))
    prints = spark.read.parquet(path)
    keyed = prints.filter("n_shingles > 0 and doc_id is not null")
    equal = (keyed.groupBy("key_1", "key_2", "n_shingles").agg(F.min("doc_id").alias("class_id")))
    classes = keyed.join(by_shuffle(equal.select(F.col("class_id").alias("doc_id"))), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    groups = connected_components(candidate_links(classes))
    linked = connected_components(exact_links(docs, groups))
    component = F.coalesce("component", "class_id", "doc_id")
    return (prints.select("doc_id", "n_shingles", "key_1", "key_2")
            .join(by_shuffle(equal), ["key_1", "key_2", "n_shingles"], "left")
            .join(by_shuffle(linked.withColumnRenamed("id", "class_id")), "class_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read(spark, data_dir, "documents"))
