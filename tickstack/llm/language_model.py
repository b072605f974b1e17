"""Scoring documents by prediction by partial matching (PPM) over bytes.

A byte is predicted from the longest known context; if it was never seen there, an
escape leads to the next shorter one, in which the bytes already ruled out are
excluded.  All contexts of the training texts count, however rare, and they run
across spaces into the words before, so the order of words matters.

A run is a context and the byte after it.  Documents are scored in chunks: the
distinct runs of each chunk are dealt into buckets by the end of their context,
where they meet the training counts of the same contexts, and their costs go back
to the chunk.  So no task holds the whole model, and a common run is sent once a chunk;
the number of buckets grows with the training texts.
Only the shortest contexts, whose number has a fixed bound, are sent to every task.

Word counts cover all training documents.  The most frequent words, a fixed number,
are sent to every task; the counts of all others are joined by word.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.llm.tables import held_out, read
from tickstack.session import fresh_path

ORDER = 5
#: Runs whose context is shorter than this are known to every task: at most 256 ** SHARED.
SHARED = 3
BUCKETS_A_CHUNK = 4
#: For estimating the number of chunks from that of tokens.
TOKEN_BYTES = 6
#: Texts whose runs are counted together, and how much of them is worked on at a time.
CHUNK_BYTES = 16_000_000
PIECE_BYTES = 1_000_000
#: Costs are looked up in a table of so many places.
PLACES = 1 << 22
FREQUENT_WORDS = 100_000
CACHED_WORDS = 300_000
SYMBOLS = 256
END = b"\0"
#: The end token among word counts; no word holds a space, though one may be a NUL byte.
END_TOKEN = b" "
START = b" " * ORDER


def tokens(text: str | None) -> list[bytes]:
    """Words without ASCII white space, with A to Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _line(words: list[bytes]) -> bytes:
    """A document's byte stream: each word ends in a space, and more than one space stands only at the start."""
    return START + b"".join([w + b" " for w in words]) + END


def _runs(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The run that ends at each byte after ``START``, the last byte lowest, and where each line's runs begin."""
    data = np.frombuffer(b"".join(lines), np.uint8)
    lengths = np.array([len(line) for line in lines])
    runs = np.zeros(len(data), np.int64)
    for back in range(ORDER + 1):
        runs[back:] |= data[:len(data) - back].astype(np.int64) << 8 * back
    starts = np.cumsum(lengths) - lengths
    predicted = np.ones(len(data), bool)
    predicted[(starts[:, None] + np.arange(ORDER)).ravel()] = False
    return runs[predicted], starts - ORDER * np.arange(len(lines))


def _shortened(runs: np.ndarray, order: int) -> np.ndarray:
    return runs & ((1 << 8 * (order + 1)) - 1)


def _summed(runs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs in order, and their sums."""
    order = np.argsort(runs, kind="stable")
    runs, first = np.unique(runs[order], return_index=True)
    return runs, np.add.reduceat(times[order], first) if len(first) else times


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of the wanted keys, 0 for missing ones; ``keys`` are in order from -1 up."""
    at = np.searchsorted(keys, wanted, "right") - 1
    return np.where(keys[at] == wanted, values[at], 0)


class ContextCounts:
    """Counts of the runs of one order, and by context: all runs, distinct ones, and how often the
    same bytes follow the next shorter context."""

    def __init__(self, runs: np.ndarray, times: np.ndarray, order: int, shorter: ContextCounts | None):
        self.runs, self.times = np.append(-1, runs), np.append(0, times)
        self.contexts, first = np.unique(self.runs >> 8, return_index=True)
        self.total = np.add.reduceat(self.times, first)
        self.distinct = np.diff(np.append(first, len(self.runs)))
        self.excluded = (np.zeros(len(first), np.int64) if shorter is None else np.add.reduceat(
            _found(shorter.runs, shorter.times, _shortened(self.runs, order - 1)), first))


def context_counts(runs: np.ndarray, times: np.ndarray, known: list[ContextCounts], orders: int) -> list[ContextCounts]:
    """``known`` and the counts of the next longer contexts, up to ``orders`` in all."""
    known = list(known)
    for order in range(len(known), orders):
        known.append(ContextCounts(*_summed(_shortened(runs, order), times), order, known[-1] if known else None))
    return known


def run_costs(wanted: np.ndarray, orders: list[ContextCounts]) -> np.ndarray:
    """log10 of the probability of each run's last byte after its context.

    Half a count of every byte seen is left for new ones, the escape.  Bytes seen
    after a context were also seen after its shorter ones, so what is excluded
    there follows from the next longer context alone.
    """
    costs, open_ = np.zeros(len(wanted)), np.ones(len(wanted), bool)
    distinct = excluded = np.zeros(len(wanted), np.int64)
    for order in range(len(orders) - 1, -1, -1):
        counts, runs = orders[order], _shortened(wanted, order)
        times = _found(counts.runs, counts.times, runs)
        total = _found(counts.contexts, counts.total, runs >> 8) - excluded
        seen = _found(counts.contexts, counts.distinct, runs >> 8)
        hit = open_ & (times > 0)
        costs[hit] += np.log10((times[hit] - 0.5) / total[hit])
        open_ &= ~hit
        escape = open_ & (seen > distinct)
        costs[escape] += np.log10(0.5 * (seen - distinct)[escape] / total[escape])
        distinct, excluded = seen, _found(counts.contexts, counts.excluded, runs >> 8)
    costs[open_] -= np.log10(np.maximum(1, SYMBOLS - distinct[open_]))
    return costs


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One compressed value for the 8-byte numbers between each two bounds, like bytes of all numbers side by side."""
    octets = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)
    return pa.array([zlib.compress(octets[a:b].T.tobytes(), 1) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())


def _unpacked(column, kind=np.int64) -> list[np.ndarray]:
    return [np.empty(0, kind), *(np.ascontiguousarray(np.frombuffer(zlib.decompress(v), np.uint8).reshape(8, -1).T)
                                 .view(kind).ravel() for v in column.to_pylist())]


def _pieces(lines: Iterator[bytes]) -> Iterator[list[bytes]]:
    """Lines in lists of about ``PIECE_BYTES``."""
    piece, size = [], 0
    for line in lines:
        piece.append(line)
        size += len(line)
        if size > PIECE_BYTES:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


class RunCounts:
    """Distinct runs and their counts, gathered piece by piece."""

    def __init__(self):
        self.runs = self.times = np.zeros(0, np.int64)

    def add(self, lines: list[bytes]) -> None:
        runs, times = np.unique(_runs(lines)[0], return_counts=True)
        self.runs, self.times = _summed(np.concatenate([self.runs, runs]), np.concatenate([self.times, times]))


def _dealt(counts: RunCounts, chunk: int | None, n_buckets: int) -> pa.RecordBatch:
    """Runs and, for training, their counts by bucket; all runs that share ``SHARED`` context bytes share it."""
    runs, times = counts.runs, counts.times
    bucket = ((runs >> 8 & (1 << 8 * SHARED) - 1) * 0x9E3779B1 & 0xFFFFFFFF) * n_buckets >> 32
    order = np.argsort(bucket, kind="stable")
    buckets, first = np.unique(bucket[order], return_index=True)
    bounds = np.append(first, len(runs))
    counts = _packed(times[order].astype(np.int64), bounds) if chunk is None else pa.nulls(len(buckets), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), pa.array([chunk] * len(buckets), pa.int64()),
                                       _packed(runs[order], bounds), counts], names=["bucket", "chunk", "runs", "times"])


DEALT = "bucket int, chunk long, runs binary, times binary"


def _training_runs(batches, n_buckets: int, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    counts, size = RunCounts(), 0
    for piece in _pieces(_line(tokens(text.as_py())) for batch in batches for text in batch.column(0)):
        counts.add(piece)
        size += sum(map(len, piece))
        if size > chunk_bytes:
            yield _dealt(counts, None, n_buckets)
            counts, size = RunCounts(), 0
    if size:
        yield _dealt(counts, None, n_buckets)


def _lines(packed: bytes, sizes: bytes) -> Iterator[bytes]:
    """The lines of a stored chunk."""
    unpacker, held, at = zlib.decompressobj(), b"", 0
    for size in np.frombuffer(sizes, np.int64).tolist():
        while len(held) - at < size:
            held, at = held[at:] + unpacker.decompress(packed, max(PIECE_BYTES, size)), 0
            packed = unpacker.unconsumed_tail
        yield held[at:at + size]
        at += size


def _shared_runs(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs, times = _summed(_shortened(np.concatenate(_unpacked(batch.column(0))), SHARED - 1),
                              np.concatenate(_unpacked(batch.column(1))))
        yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(times)], names=["run", "times"])


def _bucket_costs(rows: pa.Table, shared: list[ContextCounts]) -> pa.Table:
    """The costs of the runs that each chunk sent to a bucket."""
    learned, asked = rows.filter(pc.is_null(rows["chunk"])), rows.filter(pc.is_valid(rows["chunk"]))
    parts = _unpacked(asked["runs"])
    runs = np.concatenate(parts)
    wanted = np.unique(runs)
    orders = context_counts(np.concatenate(_unpacked(learned["runs"])), np.concatenate(_unpacked(learned["times"])),
                            shared, ORDER + 1)
    costs = run_costs(wanted, orders)[np.searchsorted(wanted, runs)]
    bounds = np.cumsum([len(part) for part in parts])
    return pa.table([asked["chunk"], asked["runs"], _packed(costs, bounds)], names=["chunk", "runs", "costs"])


def _place(runs: np.ndarray) -> np.ndarray:
    return (runs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).view(np.int64) & PLACES - 1


class CostTable:
    """Costs by run: read from the run's place, or by search where several runs share one."""

    def __init__(self, runs: np.ndarray, costs: np.ndarray):
        order = np.argsort(runs)
        self.runs, self.costs = runs[order], costs[order]
        places = _place(self.runs)
        self.at = np.zeros(PLACES)
        self.at[places] = self.costs
        self.at[np.bincount(places, minlength=PLACES) > 1] = np.nan

    def __getitem__(self, runs: np.ndarray) -> np.ndarray:
        found = self.at[_place(runs)]
        shared = np.flatnonzero(np.isnan(found))
        found[shared] = self.costs[np.searchsorted(self.runs, runs[shared])]
        return found


def _chunk_scores(chunk: pa.Table, costs: pa.Table) -> pa.Table:
    """The scores of a chunk's lines, whose rows are numbered from the chunk's own number up."""
    table = CostTable(np.concatenate(_unpacked(costs["runs"])), np.concatenate(_unpacked(costs["costs"], np.float64)))
    (first,), (packed,), (sizes,) = (column.to_pylist() for column in chunk.select(["chunk", "lines", "sizes"]).columns)
    scores = [np.zeros(0)]
    for piece in _pieces(_lines(packed, sizes)):
        runs, starts = _runs(piece)
        scores.append(np.add.reduceat(table[runs], starts))
    scores = np.concatenate(scores)
    return pa.table([pa.array(first + np.arange(len(scores))), pa.array(scores, pa.float64())], names=["row", "score"])


def _count_words(batches) -> Iterator[pa.RecordBatch]:
    """Word counts of a task's documents, handed on whenever many have gathered."""
    counts: Counter[bytes] = Counter()

    def handed_on() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                          names=["word", "times"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(tokens(text.as_py()))
            counts[END_TOKEN] += 1
            if len(counts) > CACHED_WORDS:
                yield handed_on()
                counts.clear()
    yield handed_on()


def _word_key(word: bytes) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


COUNTED = ("row long, doc_id long, n_tokens long, known long, base double, rare array<long>, times array<long>, "
           "chunk long, lines binary, sizes binary, bucket int, runs binary")


def _count(batches, frequent, n_buckets: int, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """A row for each document with its sums over frequent words; for each chunk one with its documents'
    byte streams, and one for each bucket with its distinct runs there."""
    row = chunk = TaskContext.get().partitionId() << 40
    packer, packed, sizes, held = zlib.compressobj(1), [], [], 0
    runs, piece, piece_size = RunCounts(), [], 0
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("known", pa.int64()),
                        ("base", pa.float64()), ("rare", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
                        ("chunk", pa.int64()), ("lines", pa.binary()), ("sizes", pa.binary()), ("bucket", pa.int32()),
                        ("runs", pa.binary())])

    def stored() -> Iterator[pa.RecordBatch]:
        if piece:
            runs.add(piece)
        whole = b"".join([*packed, packer.flush()])
        yield pa.RecordBatch.from_pylist([{"chunk": chunk, "lines": whole, "sizes": np.array(sizes, np.int64).tobytes()}], schema)
        dealt = _dealt(runs, chunk, n_buckets)
        yield pa.RecordBatch.from_arrays([dealt.column(f.name) if f.name in ("bucket", "chunk", "runs")
                                          else pa.nulls(len(dealt), f.type) for f in schema], schema=schema)

    for batch in batches:
        out = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = tokens(text.as_py())
            line = _line(words)
            counts = Counter(words)
            counts[END_TOKEN] += 1
            base = 0.0
            known, rare, rare_times = 0, [], []
            for word, times in counts.items():
                count = frequent.get(word)
                if count is None:
                    rare.append(_word_key(word))
                    rare_times.append(times)
                else:
                    known += times
                    base += times * math.log10(count + 0.1)
            if held > chunk_bytes:
                yield from stored()
                chunk, packer, packed, sizes, held = row, zlib.compressobj(1), [], [], 0
                runs, piece, piece_size = RunCounts(), [], 0
            packed.append(packer.compress(line))
            sizes.append(len(line))
            held += len(line)
            piece.append(line)
            piece_size += len(line)
            if piece_size > PIECE_BYTES:
                runs.add(piece)
                piece, piece_size = [], 0
            out.append((row, doc_id, len(words) + 1, known, base, rare, rare_times, *[None] * 5))
            row += 1
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
    if sizes:
        yield from stored()


def _byte_scores(stored: DataFrame, training: DataFrame, n_buckets: int, chunk_bytes: int) -> DataFrame:
    """The byte model's score of every document whose byte stream is in a chunk of ``stored``."""
    spark = stored.sparkSession
    chunks = stored.filter("lines is not null").select("chunk", "lines", "sizes")
    asked = stored.filter("bucket is not null").select("bucket", "chunk", "runs", F.lit(None).cast("binary").alias("times"))
    path = fresh_path(spark, "runs")
    training.select("text").mapInArrow(lambda batches: _training_runs(batches, n_buckets, chunk_bytes), DEALT).write.parquet(path)
    learned = spark.read.schema(DEALT).parquet(path)
    short = (learned.select("runs", "times").mapInArrow(_shared_runs, "run long, times long")
             .groupBy("run").agg(F.sum("times").alias("times")).toArrow())
    shared = spark.sparkContext.broadcast(context_counts(short["run"].to_numpy(), short["times"].to_numpy(), [], SHARED))
    costs = (learned.union(asked).groupBy("bucket")
             .applyInArrow(lambda rows: _bucket_costs(rows, shared.value), "chunk long, runs binary, costs binary"))
    return chunks.groupBy("chunk").cogroup(costs.groupBy("chunk")).applyInArrow(_chunk_scores, "row long, score double")


def score_documents(docs: DataFrame, training: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """log10 probabilities of every text of ``docs`` (``doc_id``, ``text``), learned from ``training`` texts.

    ``score`` is the byte model's; ``base_score`` is that of smoothed word
    frequencies, of ``train_tokens`` training tokens; ``n_known`` counts a text's
    tokens seen in training.  Every text ends in one end token, so a NULL or
    empty text has just that.  Repeated rows are scored each for itself; with an
    empty training table all words are new.  Other columns are ignored.
    ``chunk_bytes`` bounds how much text is scored at once and changes no result.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "words")
    (training.select("text").mapInArrow(_count_words, "word binary, times long")
     .groupBy("word").agg(F.sum("times").alias("times")).write.parquet(path))
    words = spark.read.schema("word binary, times long").parquet(path)
    distinct, total = words.select(F.count("*"), F.coalesce(F.sum("times"), F.lit(0))).first()
    top = words.orderBy(F.desc("times"), "word").limit(FREQUENT_WORDS).collect()
    frequent = spark.sparkContext.broadcast({bytes(r.word): r.times for r in top})

    n_buckets = BUCKETS_A_CHUNK * (1 + TOKEN_BYTES * total // chunk_bytes)
    counted = fresh_path(spark, "counted")
    (docs.select("doc_id", "text")
     .mapInArrow(lambda batches: _count(batches, frequent.value, n_buckets, chunk_bytes), COUNTED).write.parquet(counted))
    stored = spark.read.schema(COUNTED).parquet(counted)
    parts = stored.filter("row is not null").select("row", "doc_id", "n_tokens", "known", "base", "rare", "times")
    scores = _byte_scores(stored, training, n_buckets, chunk_bytes)
    keyed = words.mapInArrow(_key_words, "rare long, count long")
    rare = (parts.select("row", F.explode(F.arrays_zip("rare", "times")).alias("word")).select("row", "word.*")
            .join(keyed, "rare", "left")
            .groupBy("row").agg(F.sum(F.when(F.col("count") > 0, F.col("times"))).alias("rare_known"),
                                F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 0.1)).alias("rare_base")))
    divisor = math.log10(total + 0.1 * (distinct + 1))
    return (parts.drop("rare", "times").join(scores, "row").join(rare, "row", "left")
            .select("doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * divisor).alias("base_score"),
                    "score"))


def _key_words(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([_word_key(w) for w in batch.column(0).to_pylist()], pa.int64()),
                                          batch.column(1)], names=["rare", "count"])


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a model of nine of ten ids' texts."""
    docs = read(spark, data_dir, "documents")
    scored = score_documents(docs, docs.filter(~held_out(F.col("doc_id"), 10)))
    return scored.select("doc_id", held_out(F.col("doc_id"), 10).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
