"""Token ids stored in the fewest whole bits a vocabulary needs.

A store is a Parquet folder with one row per block.  A block holds the ids of
consecutive whole documents, each id in the same number of bits, with the
position at which each document ends; one numpy pass unpacks a block, and a
document's ids are found from its block and its neighbours' ends alone.
Blocks are numbered within the parts that tasks write, and parts follow the
order of ``doc_id``.  Spark's committed writes make a rewritten task's files
replace those of a lost one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstack.llm.encoding import text_encoder, tokenizer_path
from tickstack.llm.tables import read
from tickstack.session import fresh_path

BLOCK_IDS = 1 << 18
BLOCKS = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("start", pa.int64()),
                    ("n_ids", pa.int64()), ("bits", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                    ("ends", pa.list_(pa.int64())), ("packed", pa.binary())])
BLOCKS_DDL = ("part long, block long, start long, n_ids long, bits int, doc_ids array<long>, "
              "ends array<long>, packed binary")


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids below ``2**bits`` in ``bits`` bits each, lowest bit first."""
    octets = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, :bits // 8].tobytes()
    return np.packbits(np.unpackbits(octets, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from position ``first``, reading only the bytes that hold them."""
    low, high = first * bits // 8, -(-(first + count) * bits // 8)
    octets = np.frombuffer(packed, np.uint8, high - low, low)
    out = np.zeros((count, 4), np.uint8)
    if bits % 8 == 0:
        out[:, :bits // 8] = octets.reshape(count, bits // 8)
    else:
        skip = first * bits - low * 8
        flat = np.unpackbits(octets, bitorder="little")[skip:skip + count * bits].reshape(count, bits)
        out[:] = np.packbits(np.pad(flat, ((0, 0), (0, 32 - bits))), axis=1, bitorder="little")
    return out.view("<u4").ravel()


def _write_blocks(batches, tokenizer_file: str, end_id: int, block_ids: int) -> Iterator[pa.RecordBatch]:
    encoder = text_encoder(tokenizer_file)
    bits = max(encoder.vocabulary - 1, end_id).bit_length()
    end = end_id.to_bytes(4, "little")
    part = TaskContext.get().partitionId()
    block = start = held = 0
    doc_ids, ends, chunks = [], [], []

    def row() -> pa.RecordBatch:
        packed = pack_ids(np.frombuffer(b"".join(chunks), "<u4"), bits)
        return pa.RecordBatch.from_pylist([{
            "part": part, "block": block, "start": start, "n_ids": held, "bits": bits,
            "doc_ids": doc_ids, "ends": ends, "packed": packed}], BLOCKS)

    for batch in batches:
        for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(s.as_py() for s in batch.column(1))):
            chunks += (ids, end)
            held += len(ids) // 4 + 1
            doc_ids.append(doc_id)
            ends.append(held)
            if held >= block_ids:
                yield row()
                block, start, held = block + 1, start + held, 0
                doc_ids, ends, chunks = [], [], []
    if held:
        yield row()


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2,
                      block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of every document of ``docs`` (``doc_id``, ``text``) in ascending ``doc_id`` order.

    A document is its text's ids and ``end_id``.  A NULL or empty text stores the
    end alone; repeated ids are stored next to each other; NULL ids come first;
    an empty table gives an empty store.  Other columns are ignored.
    """
    def run(batches):
        yield from _write_blocks(batches, tokenizer_file, end_id, block_ids)

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, BLOCKS_DDL).write.parquet(path))


def _read_blocks(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            starts = [0, *row["ends"][:-1]]
            counts = np.diff([0, *row["ends"]])
            ids = unpack_ids(row["packed"], row["bits"], 0, row["n_ids"])
            crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts, row["ends"])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(np.array(starts) + row["start"] + row["base"]),
                 pa.array(counts), pa.array(crcs, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document, from its unpacked ids: global start, count and crc32.

    The store's parts are at most as many as the tasks that wrote it, so their
    running totals are small enough to sum in order and to broadcast.
    """
    blocks = spark.read.schema(BLOCKS_DDL).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
             .select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("base")))
    return (blocks.join(F.broadcast(parts), "part")
            .mapInArrow(_read_blocks, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' byte-level ids to a new store, and list what reading it back gives."""
    path = fresh_path(spark, "token-store")
    write_token_store(read(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return token_index(spark, path)
