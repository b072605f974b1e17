"""Text operators against brute force; all texts and pages are made up for the tests."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tickstack.llm import decontamination, language, language_model, near_duplicates, quality, urls
from tickstack.llm.shingles import word_hashes

DOC = "doc_id long, text string"
draw = random.Random(5)
VOCABULARY = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(400)]


def _words(n):
    return draw.choices(VOCABULARY, k=n)


@pytest.fixture(scope="module")
def texts():
    """Random texts, chains of edited copies, exact copies and odd rows."""
    out = [" ".join(_words(draw.randint(1, 120))) for _ in range(60)]
    for start in range(6):
        words = _words(80)
        for _ in range(12):
            words = list(words)
            words[draw.randrange(80)] = f"new{draw.random()}"
            out.append(" ".join(words))
    return [*out, *out[:5], out[0].upper(), None, "", " \n\t", "one", "ONE", "one two", "x " * 5000]


def test_near_duplicates_equal_exhaustive_comparison(spark, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOC + ", component int")
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert all(got[i].n_shingles == len(s) and got[i].kept == (group[i] == i) for i, s in enumerate(sets))
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def _edited(words, edits):
    """``words`` with so many of them replaced, dropped or added to."""
    words = list(words)
    for _ in range(edits):
        at = draw.randrange(len(words))
        words[at:at + draw.choice([0, 1, 1])] = draw.choice([[f"new{draw.random()}"], []])
    return words


def _fewest_edits(passage, text):
    """Plain search for the stretch of ``text`` nearest to ``passage``."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(passage, 1):
        last, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (word != other)))
    return min(row)


def test_edited_passages_are_found_and_others_are_not():
    passages = [_words(n) for n in (*range(12, 60, 3), 150)]
    index = decontamination.PassageIndex([(i, word_hashes(" ".join(p))) for i, p in enumerate(passages)])
    texts, there = [], []
    for n in range(400):
        item = n % len(passages)
        copy = _edited(passages[item], n % (1 + len(passages[item]) // 5))
        texts.append(" ".join([*_words(draw.randint(0, 60)), *copy, *_words(draw.randint(0, 60))]))
        there.append({i for i, p in enumerate(passages) if _fewest_edits(p, texts[-1].split()) <= index.edits[index.ids.index(i)]})
    found = [{i for i, _, _ in hits} for hits in index.search([*texts, None, ""])]
    assert found[-2:] == [set(), set()] and all(f <= t for f, t in zip(found, there))
    assert sum(map(len, found)) >= 0.95 * sum(map(len, there)) > 300
    assert [{h[0] for h in next(index.search([text]))} for text in texts[:50]] == found[:50]  # whatever lies beside a text
    assert list(decontamination.PassageIndex([]).search(["a b c d"])) == [[]]


def test_found_passages_name_their_place_and_short_ones_match_exactly():
    long, short = _words(20), ["only", "four", "words", "here"]
    index = decontamination.PassageIndex([(7, word_hashes(" ".join(long))), (8, word_hashes(" ".join(short))), (9, word_hashes(""))])
    text = " ".join([*"x" * 9, *short, *"y" * 5, *long[:10], "new", *long[10:], "z"])
    assert sorted(next(index.search([text]))) == [(7, 1, 18), (8, 0, 9)]
    assert next(index.search(["only four other words here"])) == []


def test_language_model_tells_languages_apart_and_marks_letterless_texts(spark):
    rows = [(i, " ".join(draw.choices(["der", "und", "nicht", "ist"] if i % 2 else ["the", "and", "not", "is"], k=20)),
             "de" if i % 2 else "en") for i in range(40)]
    labelled = spark.createDataFrame([*rows, (90, None, "en"), (91, "the", None)], DOC + ", lang string")
    model = language.fit_language_model(labelled)
    docs = spark.createDataFrame([(1, "nichts und"), (2, "then and"), (3, None), (4, "12 !")], DOC)
    got = {r.doc_id: (r.lang_pred, r.lang_score) for r in language.identify_language(docs, model).collect()}
    assert got[1][0] == "de" and got[2][0] == "en" and got[3] == got[4] == ("und", 0.0)
    assert language.fit_language_model(labelled.limit(0)).predict("the") == ("und", 0.0)


def test_quality_rules_separate_labelled_texts(spark):
    rows = [(i, " ".join(_words(30)).upper() + "!!" if i % 3 == 0 else " ".join(_words(30))) for i in range(90)]
    docs = spark.createDataFrame([*rows, (100, None), (101, "")], DOC)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert all(got[i].quality_pred == int(i % 3 > 0) for i in range(60, 90)) and 0 <= got[100].quality_score <= 1
    assert quality.fit_quality(docs, labels.limit(0)).weights == {}


def test_word_scores_match_counting_and_prefer_training_words(spark):
    docs = spark.createDataFrame([(1, "The cat the"), (2, None), (3, "zzzz qqqq")], DOC)
    training = spark.createDataFrame([(1, "the cat the dog"), (2, "")], DOC)
    got = {r.doc_id: r for r in language_model.score_documents(docs, training).collect()}
    assert [(got[i].n_tokens, got[i].n_known, got[i].train_tokens) for i in (1, 2, 3)] == [(4, 4, 6), (1, 1, 6), (3, 1, 6)]
    assert 10 ** got[2].base_score == pytest.approx(2.1 / (6 + 0.1 * 5))
    assert got[1].score > got[3].score


def test_contexts_seen_once_are_kept_among_many(spark):
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(80_000)]
    training = spark.createDataFrame([(i, " ".join(words[i::40])) for i in range(40)], DOC)
    unseen = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(300)]
    docs = spark.createDataFrame([(1, " ".join(words[:300])), (2, " ".join(unseen))], DOC)
    got = {r.doc_id: r.score for r in language_model.score_documents(docs, training).collect()}
    assert got[1] > 0.7 * got[2]


def _byte_stream(text):
    return b" " * 5 + b"".join(w + b" " for w in (text or "").lower().encode().split()) + b"\0"


def test_byte_scores_equal_a_plain_model_of_whole_texts(spark, texts):
    seen = defaultdict(Counter)
    for line in map(_byte_stream, texts[::2]):
        for i in range(5, len(line)):
            for order in range(6):
                seen[line[i - order:i]][line[i]] += 1

    def cost(context, byte):
        log, excluded = 0.0, set()
        for start in range(6):
            left = {b: n for b, n in seen[context[start:]].items() if b not in excluded}
            if byte in left:
                return log + math.log10((left[byte] - 0.5) / sum(left.values()))
            log += math.log10(0.5 * len(left) / sum(left.values())) if left else 0.0
            excluded |= set(left)
        return log - math.log10(256 - len(excluded))

    asked = [*texts, " ".join(reversed(texts[0].split())), "Zoë 東京 cab"]
    docs = spark.createDataFrame(list(enumerate(asked)), DOC)
    training = spark.createDataFrame(list(enumerate(texts))[::2], DOC)
    got = {r.doc_id: r.score for r in language_model.score_documents(docs, training).collect()}
    for i, line in enumerate(map(_byte_stream, asked)):
        assert got[i] == pytest.approx(sum(cost(line[j - 5:j], line[j]) for j in range(5, len(line))))
    assert got[0] > got[len(texts)] + 1  # the same words in another order


def test_url_rules_and_reputation(spark):
    pages = spark.createDataFrame([(1, "http://A.Example.net/en/x?q"), (2, "https://net/de"), (3, None), (4, "no scheme"),
                                   (5, "http://bad.org/x"), (6, "http://bad.org/fr/x"), (7, "http://good.org#f")],
                                  "page_id long, url string")
    outcomes = spark.createDataFrame([(f"http://{h}.org/{i}", int(h == "bad")) for h in ("bad", "good") for i in range(50)],
                                     "url string, bad int")
    got = {r.page_id: tuple(r)[1:] for r in urls.filter_urls(pages, outcomes).collect()}
    assert got == {1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("net", "/de", "net/", "block"),
                   3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("bad.org", "/x", None, "block"),
                   6: ("bad.org", "/fr/x", "org/fr/", "allow"), 7: ("good.org", "", None, "allow")}


def test_hosts_without_outcomes_follow_their_domain(spark):
    pages = spark.createDataFrame([(1, "http://new.bad.org/x"), (2, "http://new.good.org/x")], "page_id long, url string")
    outcomes = spark.createDataFrame([(f"http://{h}{i % 5}.{d}.org/{i}", int(d == "bad")) for d in ("bad", "good")
                                      for h in "ab" for i in range(50)], "url string, bad int")
    got = {r.page_id: r.verdict for r in urls.filter_urls(pages, outcomes).collect()}
    assert got == {1: "block", 2: "allow"}


def test_domains_below_suffixes_of_two_labels(spark):
    pages = spark.createDataFrame([(1, "http://b.spam.co.uk/"), (2, "http://b.fine.co.uk/"), (3, "http://new.co.uk/")],
                                  "page_id long, url string")
    outcomes = spark.createDataFrame([(f"http://a{i % 5}.{d}.co.uk/{i}", int(d == "spam")) for d in ("spam", "fine", "good")
                                      for i in range(50)], "url string, bad int")
    got = {r.page_id: r.verdict for r in urls.filter_urls(pages, outcomes).collect()}
    assert got == {1: "block", 2: "allow", 3: "allow"}


def test_nul_words_are_words_and_not_ends(spark):
    docs = spark.createDataFrame([(1, "\0"), (2, "a")], DOC)
    got = {r.doc_id: r for r in language_model.score_documents(docs, docs.filter("doc_id = 2")).collect()}
    assert [(got[i].n_tokens, got[i].n_known, got[i].train_tokens) for i in (1, 2)] == [(2, 1, 2), (2, 2, 2)]


def test_scores_do_not_depend_on_how_texts_are_chunked(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), DOC).coalesce(1)
    whole = {r.doc_id: r.score for r in language_model.score_documents(docs, docs).collect()}
    parts = {r.doc_id: r.score for r in language_model.score_documents(docs, docs, chunk_bytes=3_000).collect()}
    assert len(parts) == len(texts) and parts == pytest.approx(whole)


def test_stored_lines_are_read_back_in_pieces(monkeypatch):
    monkeypatch.setattr(language_model, "PIECE_BYTES", 700)
    lines = [_byte_stream(" ".join(_words(n))) for n in (0, 3, 400, 1, 90, 2000, 5)]
    sizes = np.array([len(line) for line in lines], np.int64).tobytes()
    assert list(language_model._lines(zlib.compress(b"".join(lines)), sizes)) == lines
    assert sum(language_model._pieces(iter(lines)), []) == lines


def test_signs_that_only_look_like_letters_have_no_language(spark):
    model = language.LanguageModel(["en"], None, {})
    assert model.predict("½ ² ³") == ("und", 0.0)
    docs = spark.createDataFrame([(1, "½", "own", "too")], "doc_id long, text string, language string, _counts string")
    fitted = language.fit_language_model(spark.createDataFrame([(1, "the and", "en")], DOC + ", lang string"))
    found = language.identify_language(docs, fitted).first()
    assert (found.lang_pred, found.language, found._counts) == ("und", "own", "too")
    assert quality.score_quality(docs, quality.RuleEnsemble(0.0, {})).first()._counts == "too"
