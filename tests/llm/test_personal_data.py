import hashlib
import random
import re

from tickstack.llm.personal_data import document_personal_data, personal_spans, sanitize

# All addresses and numbers here are made up for the test.
CARD = "4539 1488 0343 6467"
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    out = []
    for kind, form in FORMS.items():
        for match in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == "ip" and any(int(p) > 255 for p in match[0].split("."))
                    or kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits))
                    or kind == "phone" and not 9 <= len(digits) <= 15):
                continue
            out.append((kind, *match.span()))
    return out


def test_forms_match_plain_expressions(spark):
    rng = random.Random(4)
    pieces = ["a@b.c", "@", ".", "x-y", "%", "+", "1", "23", "256", "0", "000255", " ", "-", "(", ")", "\n", "ä€𝄞", CARD, "1.2.3.4",
              "+49 (30) 1234-567", "@x.y", "4539148803436467", "é@è.fr", ".5", "q"]
    texts = [None, "", CARD * 2, f"1 {CARD}", f"{CARD}-0", "1.2.3.4.5.6.7.8", "1.2.3.256 1.2.3.4", "a@b.c%d@e.f", "a@b@c.d", "0.00.000.0000",
             "7" * 30_000, "1 " * 20_000, "a" * 60_000 + "@", "a@b" + ".c" * 30_000, "+1" + " " * 30_000]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_spans(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        assert [(s.kind, s.start, s.stop) for s in row.spans] == expected(texts[row.doc_id]), texts[row.doc_id]
        assert all(s.value == row.text[s.start:s.stop] for s in row.spans)


def made_up_letters():
    """A name that only goes with one address, among words that go with everything."""
    rng = random.Random(1)
    common = ["the", "house", "letter", "answer", "please", "write", "tomorrow", "about", "window", "garden"]

    def words(n):
        return " ".join(rng.choices(common, k=n))

    rows = [(i, f"{words(9)} Zebedee {words(3)} zeb{i % 2}@mail.example {words(9)}\n{words(30)} ZEBEDEE, {words(4)}") for i in range(12)]
    rows += [(100 + i, f"{words(12)} one{i}@mail.example {words(12)}") for i in range(40)]
    return rows + [(200 + i, words(30)) for i in range(400)]


def test_words_that_reveal_an_entity(spark):
    rows = made_up_letters()
    docs = spark.createDataFrame([(*r, "own") for r in rows] + [(None, None, None)], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in sanitize(docs, generalize=0.7, remove=0.95).collect()}
    assert len(found) == len(rows) + 1 and found[None].sanitized == "" and not found[None].spans
    for doc_id, text in rows:
        row = found[doc_id]
        own = [s for s in row.spans if s.kind in ("generalized", "removed")]
        assert [s.value.lower() for s in own] == (["zebedee"] * 2 if doc_id < 12 else [])
        assert ("zebedee" in row.sanitized.lower()) is False and "@" not in row.sanitized
        if doc_id >= 200:
            assert row.sanitized == text
    everything = sanitize(docs, generalize=0.5, remove=0.7).filter("doc_id = 0").first()
    assert {s.kind for s in everything.spans} == {"email", "removed"} and "  " in everything.sanitized


def test_document_table(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    found = document_personal_data(spark, odd).collect()
    assert len(found) == len(texts)
    for row in found:
        want = expected(texts[row.doc_id])
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert row.spans.startswith(listed)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for k, *_ in want) for kind in FORMS]


def test_empty_table(spark):
    assert sanitize(spark.createDataFrame([], "doc_id long, text string")).count() == 0
