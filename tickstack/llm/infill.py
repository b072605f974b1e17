"""Rearranging documents for fill-in-the-middle training with a piece table.

A document is a list of descriptors (buffer, start, stop) over two immutable
buffers: its own text and the sentinels.  Cutting splits descriptors, an
arrangement puts them in another order with a sentinel before each, and the
inverse order restores the document.  No text is copied until a result is
written, and hashes read the descriptors one after the other.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickstack.llm.tables import read

#: Sentinels of prefix, middle and suffix.
SENTINELS = ("<P>", "<M>", "<S>")
PLAIN = "plain"
#: The order in which each form puts prefix (0), middle (1) and suffix (2).
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
TEXT, MARKS = 0, 1
OUTPUT_BYTES = 16_000_000

_LINE = re.compile(rb"[^\n]*\n|[^\n]+")


class Piece(NamedTuple):
    buffer: int
    start: int
    stop: int


class PieceTable:
    """A document as descriptors over its text and the sentinel buffer, neither of which ever changes."""

    def __init__(self, text: bytes, marks: bytes = b"", pieces: list[Piece] | None = None):
        self.buffers = memoryview(text), memoryview(marks)
        self.pieces = [Piece(TEXT, 0, len(text))] if pieces is None else pieces

    def _with(self, pieces: list[Piece]) -> PieceTable:
        return PieceTable(*self.buffers, pieces)

    def cut(self, places: list[int]) -> PieceTable:
        """Split the descriptors at ascending byte places of the document."""
        out, at, waiting = [], 0, list(places)
        for buffer, start, stop in self.pieces:
            while waiting and waiting[0] <= at + stop - start:
                middle = start + waiting.pop(0) - at
                out.append(Piece(buffer, start, middle))
                at, start = at + middle - start, middle
            out.append(Piece(buffer, start, stop))
            at += stop - start
        return self._with(out)

    def arranged(self, order: tuple[int, ...], marks: list[Piece]) -> PieceTable:
        """The descriptors in ``order``, each behind its own sentinel."""
        return self._with([piece for i in order for piece in (marks[i], self.pieces[i])])

    def restored(self, order: tuple[int, ...]) -> PieceTable:
        """Undo ``arranged``: leave the sentinels out and put the descriptors back by the inverse order."""
        own = self.pieces[1::2]
        return self._with([own[order.index(i)] for i in range(len(order))])

    def parts(self) -> Iterator[memoryview]:
        return (self.buffers[buffer][start:stop] for buffer, start, stop in self.pieces)

    def text(self) -> bytes:
        return b"".join(self.parts())

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.parts():
            digest.update(part)
        return digest.hexdigest()


class Sentinels:
    """Sentinel strings that are found again wherever they are put between stretches of text without them."""

    def __init__(self, strings: tuple[str, ...] = SENTINELS):
        self.strings = [s.encode() for s in strings]
        for a in self.strings:
            if not a or any(a in b for b in self.strings if b is not a) or any(
                    b.startswith(a[i:]) for b in self.strings for i in range(1, len(a))):
                raise ValueError(f"sentinels {strings} are empty or overlap")
        self.buffer = b"".join(self.strings)
        ends = np.cumsum([len(s) for s in self.strings]).tolist()
        self.pieces = [Piece(MARKS, end - len(s), end) for s, end in zip(self.strings, ends)]

    def within(self, text: bytes) -> bool:
        return any(s in text for s in self.strings)


def _code_points(part: memoryview) -> int:
    return int((np.frombuffer(part, np.uint8) & 0xC0 != 0x80).sum())


class Infill(NamedTuple):
    """One document's arrangement; lengths of prefix and middle are code points, None if it stays plain."""

    lines: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    table: PieceTable


def arrange(text: bytes, doc_id: int | None, marks: Sentinels, seed: int, rate: int, spm_rate: int) -> Infill:
    """Cut a text at two lines and arrange it, as the hash of ``seed`` and ``doc_id`` says."""
    ends = [0, *(m.end() for m in _LINE.finditer(text))]
    lines = len(ends) - 1
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    one, other, chance, kind = (int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))
    if not text or chance % 100 >= rate or marks.within(text):
        return Infill(lines, PLAIN, None, None, PieceTable(text))
    form = "spm" if kind % 100 < spm_rate else "psm"
    first, second = sorted((one % (lines + 1), other % (lines + 1)))
    whole = PieceTable(text, marks.buffer).cut([ends[first], ends[second]])
    prefix, middle, _ = whole.parts()
    return Infill(lines, form, _code_points(prefix), _code_points(middle), whole.arranged(ORDERS[form], marks.pieces))


def restore(output: bytes, form: str, marks: Sentinels) -> PieceTable:
    """The document behind an arranged text, as descriptors over that text."""
    if form == PLAIN:
        return PieceTable(output)
    places: list[int] = []
    for i in ORDERS[form]:
        start = output.index(marks.strings[i], places[-1] if places else 0)
        places += [start, start + len(marks.strings[i])]
    cut = PieceTable(output).cut(places)
    return PieceTable(output, b"", cut.pieces[1:]).restored(ORDERS[form])


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size_at: int) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``OUTPUT_BYTES`` of the bytes in column ``size_at``, so long texts do not pile up."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[size_at])
        if size > OUTPUT_BYTES or len(held) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def fill_in_middle(docs: DataFrame, sentinels: tuple[str, str, str] = SENTINELS, seed: int = 7, rate: int = 100,
                   spm_rate: int = 50) -> DataFrame:
    """Cut every row of ``docs`` (``doc_id``, ``text``) into prefix, middle and suffix and put the middle last.

    Cuts fall between lines.  They, the ``rate`` percent of documents that are
    arranged and the ``spm_rate`` percent of those that start with the suffix
    follow from a hash of ``seed`` and ``doc_id``, so every run gives the same
    result.  ``sentinels`` stand before prefix, middle and suffix.  Returns
    ``doc_id, n_lines, form, prefix_chars, middle_chars, output, output_sha256``.

    A NULL text counts as empty.  Empty texts and those that contain a sentinel
    stay as they are, with form ``plain`` and NULL lengths.  A NULL ``doc_id`` is
    hashed as an empty one, repeated rows are arranged alike, and other columns
    are ignored.
    """
    marks = Sentinels(sentinels)
    schema = pa.schema([("doc_id", pa.int64()), ("n_lines", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.string()), ("output_sha256", pa.string())])

    def rows(batches) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                done = arrange(text.as_py() or b"", doc_id, marks, seed, rate, spm_rate)
                yield (doc_id, done.lines, done.form, done.prefix_chars, done.middle_chars, done.table.text(),
                       done.table.sha256())

    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _in_batches(rows(batches), schema, 5),
        "doc_id long, n_lines long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")


def restore_documents(arranged: DataFrame, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """``arranged`` (``form``, ``output`` and any other columns) with the documents' own ``text`` and its ``text_sha256``.

    Columns of these two names are replaced.
    """
    marks = Sentinels(sentinels)
    kept = arranged.drop("text", "text_sha256")
    at = kept.columns.index("form"), kept.columns.index("output")

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms, outputs = batch.column(at[0]).to_pylist(), batch.column(at[1]).cast(pa.binary())
            tables = [restore(output.as_py(), form, marks) for form, output in zip(forms, outputs)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([t.text() for t in tables], pa.binary()).cast(pa.string()),
                 pa.array([t.sha256() for t in tables], pa.string())],
                names=[*batch.schema.names, "text", "text_sha256"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(run, f"{fields}, text string, text_sha256 string")


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrange all documents for fill-in-the-middle training and restore each from the result alone."""
    done = restore_documents(fill_in_middle(read(spark, data_dir, "documents")))
    return done.selectExpr("doc_id", "n_lines AS n", "form", "prefix_chars", "middle_chars", "output_sha256",
                           "text_sha256 AS restored_sha256")
