"""Finding benchmark passages, also edited ones, in documents.

Passages and texts are compared as word sequences.  Windows as long as a passage
are embedded by CGK random walks, which turn edit distance into Hamming distance,
and looked up in tables of the passages' embeddings by samples of few positions.
The samples are repeated until nearly every copy within the allowed edits agrees
with its passage in one of them; what they find is confirmed by its exact edit distance.

Any such copy keeps a known number of the passage's three-word runs whole.  Places
where fewer runs of any passage stand together hold no copy, so no window begins there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.llm.shingles import mix, word_hashes
from tickstack.llm.tables import read

RUN = 3
#: A shorter passage is only found word for word.
LEAST_WORDS = 8
EDIT_SHARE = 0.2
#: Walks, samples of each walk, and positions in a sample.
WALKS, SAMPLES, SAMPLED = 8, 8, 2
#: Lengths of passages that share samples differ by at most this factor.
LENGTHS = 1.3
#: Passages are sent to the tasks in blocks of this many.
BLOCK_ITEMS = 10_000
FILTER_BITS = 22
SLICE_WORDS, SLICE_WINDOWS = 500_000, 20_000


def _runs(words: np.ndarray, width: int = RUN) -> np.ndarray:
    """A hash for every ``width`` words in a row."""
    out = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        out = mix(out + words[i:len(words) - width + 1 + i])
    return out


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All words, with a 0 after each text, and the places of these."""
    words = np.concatenate([np.zeros(0, np.uint64), *(part for text in texts for part in (text, np.zeros(1, np.uint64)))])
    return words, np.cumsum([len(text) + 1 for text in texts], dtype=np.int64) - 1


def _matches(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of places in ``wanted`` and in the ordered ``keys`` that hold the same value."""
    low = np.searchsorted(keys, wanted)
    times = np.searchsorted(keys, wanted, "right") - low
    return np.repeat(np.arange(len(wanted)), times), np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())


def embed(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, walk: int, steps: int) -> np.ndarray:
    """The first ``steps`` of the CGK embedding of the stretches of ``words`` from ``starts`` to ``ends``, where 0 stands.

    Each step writes the word under the pointer and moves on if a random bit of
    step and word says so, so two sequences that differ by few edits soon walk
    in step again.
    """
    at = starts
    out = np.empty((steps, len(starts)), np.uint64)
    for step in range(steps):
        out[step] = words[at]
        bit = mix(out[step] + np.uint64(walk * 65_537 + step + 1)) & np.uint64(1)
        at = np.minimum(at + bit.astype(np.int64), ends)
    return out


def edit_distance(passage: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``passage`` into any stretch of ``text``, and where the first such stretch ends."""
    place = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(passage, 1):
        best = np.minimum(row + 1, np.concatenate([[i], row[:-1] + (text != word)]))
        row = np.minimum.accumulate(best - place) + place
    return int(row.min()), int(row.argmin())


class SampledPassages:
    """Tables of the sampled embeddings of passages of similar length."""

    def __init__(self, items: np.ndarray, words: list[np.ndarray], edits: np.ndarray):
        self.items = items
        lengths = np.array([len(w) for w in words])
        self.widest = int((lengths + edits).max())
        self.least_runs = int((lengths - RUN + 1 - RUN * edits).min())
        # A pointer moves at every second step, so these reach three quarters of the shortest passage.
        self.steps = int(1.5 * lengths.min())
        draw = np.random.default_rng(self.steps)
        self.samples = [[draw.choice(self.steps, SAMPLED, replace=False) for _ in range(SAMPLES)] for _ in range(WALKS)]
        joined, ends = _joined(words)
        self.tables = []
        for keys in self._keys(joined, ends - lengths, ends):
            order = np.argsort(keys, kind="stable")
            self.tables.append((keys[order], items[order]))

    def _keys(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
        """For each sample the hashes of the words that the embeddings have there."""
        for walk, samples in enumerate(self.samples):
            embedded = embed(words, starts, ends, walk, self.steps)
            for positions in samples:
                yield reduce(lambda key, position: mix(key + embedded[position]), positions, np.zeros(len(starts), np.uint64))

    def _windows(self, ends: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Where windows begin that hold enough of the known runs, which begin at ``runs``."""
        high, last = runs[:max(0, len(runs) - self.least_runs + 1)], runs[self.least_runs - 1:]
        text = np.searchsorted(ends, high)
        low = np.maximum(last - self.widest + RUN, np.where(text > 0, ends[text - 1] + 1, 0))
        kept = (text == np.searchsorted(ends, last)) & (low <= high)
        low, high = low[kept], high[kept]
        low[1:] = np.maximum(low[1:], high[:-1] + 1)
        counts = high - low + 1
        return np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())

    def candidates(self, words: np.ndarray, ends: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Rows of an item and the start of a window that agrees with it in a sample, in order."""
        starts = self._windows(ends, runs)
        found = [np.zeros((0, 2), np.int64)]
        for first in range(0, len(starts), SLICE_WINDOWS):
            own = starts[first:first + SLICE_WINDOWS]
            for (keys, items), wanted in zip(self.tables, self._keys(words, own, ends[np.searchsorted(ends, own)])):
                window, at = _matches(keys, wanted)
                found.append(np.stack([items[at], own[window]], axis=1))
        return np.unique(np.concatenate(found), axis=0)


class PassageIndex:
    """Passages by their sampled embeddings, and very short ones by all their words."""

    def __init__(self, passages: list[tuple[object, np.ndarray]], edit_share: float = EDIT_SHARE):
        passages = sorted((p for p in passages if len(p[1])), key=lambda p: len(p[1]))
        self.ids, self.words = [i for i, _ in passages], [words for _, words in passages]
        lengths = np.array([len(w) for w in self.words], np.int64)
        # With more edits than this no run would have to stay whole.
        self.edits = np.where(lengths < LEAST_WORDS, 0,
                              np.minimum((lengths * edit_share).astype(np.int64), (lengths - RUN) // RUN))
        self.short = []
        for width in np.unique(lengths[lengths < LEAST_WORDS]).tolist():
            items = np.flatnonzero(lengths == width)
            keys = np.concatenate([_runs(self.words[i], width) for i in items])
            order = np.argsort(keys, kind="stable")
            self.short.append((width, keys[order], items[order]))
        first = int((lengths < LEAST_WORDS).sum())
        self.run = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(_runs, self.words[first:])]))
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[(self.run >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
        self.sampled = []
        while first < len(lengths):
            end = int(np.searchsorted(lengths, LENGTHS * lengths[first], "right"))
            self.sampled.append(SampledPassages(np.arange(first, end), self.words[first:end], self.edits[first:end]))
            first = end

    def _known_runs(self, words: np.ndarray) -> np.ndarray:
        runs = _runs(words)
        at = np.flatnonzero(self.maybe[(runs >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        return at[_matches(self.run, runs[at])[0]]

    def _search(self, texts: list[np.ndarray]) -> list[list[tuple[object, int, int]]]:
        words, ends = _joined(texts)
        begins = ends - [len(text) for text in texts]
        found: list[dict[int, tuple[object, int, int]]] = [{} for _ in texts]
        for width, keys, items in self.short:
            for place, at in zip(*_matches(keys, _runs(words, width))):
                text = int(np.searchsorted(ends, place))
                found[text].setdefault(int(items[at]), (self.ids[items[at]], 0, int(place - begins[text])))
        runs = self._known_runs(words) if self.sampled else np.zeros(0, np.int64)
        for group in self.sampled:
            near = group.candidates(words, ends, runs)
            text = np.searchsorted(ends, near[:, 1])
            # Windows that reach into each other are confirmed as one stretch.
            apart = (np.diff(near[:, 0]) > 0) | (np.diff(text) > 0) | (np.diff(near[:, 1]) > group.widest)
            for stretch in np.split(np.arange(len(near)), np.flatnonzero(apart) + 1) if len(near) else ():
                item, own = int(near[stretch[0], 0]), int(text[stretch[0]])
                if item in found[own]:
                    continue
                passage, edits = self.words[item], int(self.edits[item])
                # A window may begin up to its slack before or after the copy.
                low = max(int(begins[own]), int(near[stretch[0], 1]) - len(passage))
                part = words[low:min(int(ends[own]), int(near[stretch[-1], 1]) + len(passage) + group.widest)]
                distance, end = edit_distance(passage, part)
                if distance <= edits:
                    length = edit_distance(passage[::-1], part[:end][::-1])[1]
                    found[own][item] = self.ids[item], distance, low + end - length - int(begins[own])
        return [list(hits.values()) for hits in found]

    def search(self, texts: Iterable[str | None]) -> Iterator[list[tuple[object, int, int]]]:
        """For each text (passage id, edits, first word) of every passage found in it."""
        held: list[np.ndarray] = []
        size = 0
        for text in texts:
            held.append(word_hashes(text))
            size += len(held[-1])
            if size > SLICE_WORDS:
                yield from self._search(held)
                held, size = [], 0
        if held:
            yield from self._search(held)


def _search(batches, index: PassageIndex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (text.as_py() for text in batch.column(1))
        found = [(doc_id, *hit) for doc_id, hits in zip(batch.column(0).to_pylist(), index.search(texts)) for hit in hits]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                             names=["doc_id", "item_id", "edits", "first_word"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Every passage of ``benchmark`` (``item_id``, ``text``) that a row of ``docs`` (``doc_id``, ``text``) holds.

    One row per document and passage with the edits between them, at most
    ``edit_share`` of the passage's words, and the word at which it begins.  The
    passages are compared with all documents in blocks, so what a task is sent
    is bounded however many there are.

    Passages under eight words are found only word for word, NULL and empty ones
    never; NULL and empty documents hold nothing.
    Repeated documents or passages are each reported.  Other columns are ignored.
    """
    schema = "doc_id long, item_id long, edits long, first_word long"

    def searched(index: Broadcast) -> DataFrame:
        return docs.select("doc_id", "text").mapInArrow(lambda batches: _search(batches, index.value), schema)

    return reduce(DataFrame.union, map(searched, _indexes(benchmark, edit_share)))


def _indexes(benchmark: DataFrame, edit_share: float) -> Iterator[Broadcast]:
    """An index for each block of passages, at least one."""
    context = benchmark.sparkSession.sparkContext
    passages = ((row.item_id, word_hashes(row.text)) for row in benchmark.select("item_id", "text").toLocalIterator())
    first = True
    while (block := list(islice(passages, BLOCK_ITEMS))) or first:
        yield context.broadcast(PassageIndex(block, edit_share))
        first = False


def drop_leaking(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns.

    Each row is judged where it lies, by its own text, so repeated and NULL ids make no difference.
    """
    def clean(docs: DataFrame, index: Broadcast) -> DataFrame:
        @F.pandas_udf("boolean")
        def holds_none(texts: pd.Series) -> pd.Series:
            return pd.Series([not hits for hits in index.value.search(texts)], dtype=bool)

        return docs.filter(holds_none("text"))

    return reduce(clean, _indexes(benchmark, edit_share), docs)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark passages found in all documents."""
    return find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
