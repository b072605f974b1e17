"""Packing tokenized documents into training sequences of near-equal length.

Documents are read where they lie: each task tokenizes its rows and packs them
in groups of a few hundred sequences, so nothing is shuffled and memory is
bounded by one group, whatever a source's share of the rows.

Within a group the pieces are dealt to windows by Karmarkar-Karp multiway
differencing: every piece starts as a partial partition, and the two partial
partitions with the largest imbalance are merged with their loads opposed until
one is left.  If its fullest window exceeds the capacity, one more window is
added and the group is dealt again.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tickstack.llm.encoding import text_encoder, tokenizer_path
from tickstack.llm.tables import read

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, padding long")


def difference_partition(weights: np.ndarray, windows: int) -> tuple[np.ndarray, list[list[int]]]:
    """Deal items to ``windows`` near-equal windows: loads, and each window's item numbers.

    A partial partition holds its loads in descending order, and for each load
    the root of a binary tree whose leaves are the items behind it.
    """
    items = len(weights)
    parents: list[tuple[int, int]] = []
    heap = []
    for i, weight in enumerate(weights):
        load = np.zeros(windows, np.int64)
        root = np.full(windows, -1, np.int64)
        load[0], root[0] = weight, i
        heap.append((-int(weight), i, load, root))
    heapq.heapify(heap)
    order = items
    while len(heap) > 1:
        _, _, load, root = heapq.heappop(heap)
        _, _, other, other_root = heapq.heappop(heap)
        load, other_root = load + other[::-1], other_root[::-1]
        both = np.flatnonzero((root >= 0) & (other_root >= 0))
        merged = np.where(root >= 0, root, other_root)
        merged[both] = np.arange(len(parents), len(parents) + len(both)) + items
        parents.extend(zip(root[both].tolist(), other_root[both].tolist()))
        by_load = np.argsort(-load, kind="stable")
        load, order = load[by_load], order + 1
        heapq.heappush(heap, (int(load[-1] - load[0]), order, load, merged[by_load]))
    _, _, loads, roots = heap[0]
    members = []
    for root in roots.tolist():
        found, stack = [], [root] if root >= 0 else []
        while stack:
            node = stack.pop()
            if node < items:
                found.append(node)
            else:
                stack.extend(parents[node - items])
        members.append(found)
    return loads, members


def balanced_windows(weights: np.ndarray, capacity: int) -> list[list[int]]:
    """Item numbers of each window, in as few near-equal windows as differencing fits."""
    windows = max(1, -(-int(weights.sum()) // capacity))
    while True:
        loads, members = difference_partition(weights, windows)
        if loads[0] <= capacity:
            return [m for m in members if m]
        windows += 1


def padded_length(length: int, capacity: int) -> int:
    """A sequence is padded to the capacity unless its length is a power of two."""
    return length if length & (length - 1) == 0 else capacity


def _pack(batches, tokenizer_file: str, end_id: int, capacity: int, piece: int, windows: int) -> Iterator[pa.RecordBatch]:
    encoder = text_encoder(tokenizer_file)
    end = end_id.to_bytes(4, "little")
    next_sequence = TaskContext.get().partitionId() << 40
    whole: list[tuple] = []
    parts: list[tuple] = []
    held = 0

    def rows(sequences: list[list[tuple]]) -> pa.RecordBatch:
        nonlocal next_sequence
        out = []
        for pieces in sequences:
            length = sum(p[2] for p in pieces)
            padding = padded_length(length, capacity) - length
            offset = 0
            for p in pieces:
                out.append((*p, next_sequence, offset, padding))
                offset += p[2]
            next_sequence += 1
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=names)

    def grouped() -> list[list[tuple]]:
        dealt = balanced_windows(np.array([p[2] for p in parts], np.int64), capacity)
        return [[p] for p in whole] + [[parts[i] for i in sorted(window)] for window in dealt]

    for batch in batches:
        doc_ids = batch.column(0).to_pylist()
        for doc_id, ids in zip(doc_ids, encoder.encode(s.as_py() for s in batch.column(1))):
            ids += end
            total, start = len(ids) // 4, 0
            while start < total:
                left = total - start
                length = capacity if left >= capacity else min(left, piece)
                crc = zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)])
                (whole if length == capacity else parts).append((doc_id, start, length, crc, total))
                held += length if length < capacity else 0
                start += length
            # Very short documents close a group by their number, which bounds its memory.
            if held >= windows * capacity or len(whole) > 10 * windows or len(parts) >= 64 * windows:
                yield rows(grouped() if parts else [[p] for p in whole])
                whole, parts, held = [], [], 0
    if whole or parts:
        yield rows(grouped() if parts else [[p] for p in whole])


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096,
                   piece: int = 1024, windows: int = 256) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` ids.

    A document is its text's ids and ``end_id``; it fills whole sequences while
    it has ``capacity`` ids left, and the rest is cut into pieces of at most
    ``piece`` ids, which are balanced over about ``windows`` sequences at a time.
    One row per piece, with its place in document and sequence, the crc32 of its
    ids and the padding of its sequence.

    A NULL or empty text is a document of one id, the end; repeated rows are
    packed each for itself; an empty table gives no rows; a NULL ``doc_id`` is
    carried as it is.  Other columns are ignored.
    """
    def run(batches):
        yield from _pack(batches, tokenizer_file, end_id, capacity, piece, windows)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 ids of the word-level vocabulary."""
    return pack_documents(read(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
