import hashlib
import re

import pytest

from tickstack.llm.infill import PieceTable, Sentinels, fill_in_middle, restore, restore_documents

# Made-up texts: odd line ends, wide letters, sentinels inside, half sentinels at the cuts.
TEXTS = [None, "", "\n", "\n\n\n", "one line", "a\nb\nc\nd", "a\nb\n", "ä€𝄞\nß\n x\r\ny", "has <P> inside\nb\n",
         "<\n<P\nS>\n>\n<", "<S\n>\nM>", " \n\t\n", "word " * 20_000 + "\n" + "x\n" * 5_000]


def expected(doc_id, text):
    """The arrangement worked out with plain string slices."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_arranged_and_restored(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "own") for i in range(8 * len(TEXTS))] + [(3, TEXTS[3], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = restore_documents(fill_in_middle(docs)).collect()
    assert len(found) == len(rows)
    texts = {i: text for i, text, _ in rows}
    for row in found:
        want = expected(row.doc_id, texts[row.doc_id])
        assert (row.n_lines, row.form, row.prefix_chars, row.middle_chars, row.output) == want
        assert row.output_sha256 == hashlib.sha256(want[4].encode()).hexdigest()
        assert row.text == (texts[row.doc_id] or "")
        assert row.text_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (None, None)], "doc_id long, text string")
    assert [r.text for r in restore_documents(fill_in_middle(docs)).collect()] == ["a\nb", ""]
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_rates(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "'a\nb\nc' AS text")
    some = fill_in_middle(docs, rate=25, spm_rate=100)
    forms = [r.form for r in some.select("form").collect()]
    assert 60 < forms.count("spm") < 140 and forms.count("spm") + forms.count("plain") == 400


def test_piece_table_cuts_anywhere():
    table = PieceTable(b"abcdef").cut([0, 2, 2, 6])
    assert [bytes(p) for p in table.parts()] == [b"", b"ab", b"", b"cdef", b""]
    assert table.cut([3]).text() == b"abcdef"


def test_overlapping_sentinels_are_refused():
    for strings in (("", "b", "c"), ("aa", "b", "c"), ("ab", "bc", "d"), ("a", "xay", "c")):
        with pytest.raises(ValueError):
            Sentinels(strings)
    assert restore(b"[p]x[s]y[m]z", "psm", Sentinels(("[p]", "[m]", "[s]"))).text() == b"xzy"
