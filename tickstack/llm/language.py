"""Language identification: known words first, then ever shorter character n-grams.

A model holds, per language, the log frequency of whole words and of the n-grams
of padded words.  A word that the model knows is scored by its frequency in each
language; an unseen word backs off to its longest n-grams that the model knows,
then to shorter ones.  A text takes the language with the highest sum, and the
score is that language's share after the sums are turned into probabilities.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.llm.tables import free_name, hashed_sample, held_out, read

UNDETERMINED = "und"
#: About so many rows are fitted on at most; all their words and n-grams are kept, and that bounds what is broadcast.
TRAINING_ROWS = 4_000
GRAMS = (4, 3, 2, 1)
CACHED_WORDS = 300_000
#: Evidence of one word counts at most this much (log probability ratio) for or against a language.
WORD_LIMIT = 4.0
#: Words in one text are not independent; their summed evidence is tempered to an average over this many.
SCORE_WORDS = 8

_LETTERS = re.compile(r"[^\W\d_]+")


class Scores:
    """Rows of centred log frequencies by key: one column per language."""

    def __init__(self, rows: dict[str, int], table: np.ndarray):
        self.rows, self.table = rows, table

    @classmethod
    def fit(cls, keys: list[str], counts: np.ndarray) -> Scores:
        """Frequencies are smoothed and relative to each language's total."""
        logs = np.log((counts + 0.5) / (counts.sum(axis=0) + 1.0))
        table = np.clip(logs - logs.mean(axis=1, keepdims=True), -WORD_LIMIT, WORD_LIMIT)
        return cls({key: i for i, key in enumerate(keys)}, table)


class LanguageModel:
    """Scores of whole words and of n-grams, the longest first, for each of ``languages``."""

    def __init__(self, languages: list[str], words: Scores | None, grams: dict[int, Scores]):
        self.languages, self.words, self.grams = languages, words, grams
        self._rows, self._table = {}, None

    def __getstate__(self) -> dict:
        """Remembered words stay behind; whoever receives the model remembers its own."""
        return self.__dict__ | {"_rows": {}, "_table": None}

    def _forget(self) -> None:
        self._rows = dict(self.words.rows) if self.words else {}
        self._table = np.concatenate([self.words.table, np.zeros((CACHED_WORDS, len(self.languages)))]) if self.words else None

    def unseen_word(self, word: str) -> np.ndarray | float:
        """Score a lower-case word by its longest known n-grams; 0 for every language if none is known."""
        padded = f" {word} "
        for n, scores in self.grams.items():
            known = [r for i in range(len(padded) - n + 1) if (r := scores.rows.get(padded[i:i + n])) is not None]
            if known:
                return (scores.table[known].sum(axis=0) / n).clip(-WORD_LIMIT, WORD_LIMIT)
        return 0.0

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = Counter(_LETTERS.findall(text.lower())) if text else {}
        # The pattern also finds signs like ½, which are no letters.
        if not self.languages or not any(c.isalpha() for word in counts for c in word):
            return UNDETERMINED, 0.0
        if self._table is None:
            self._forget()
        total = np.zeros(len(self.languages))
        new = [w for w in counts if w not in self._rows]
        if len(self._rows) + len(new) > len(self._table):
            self._forget()
            new = [w for w in counts if w not in self._rows]
        for word in new:
            score = self.unseen_word(word)
            if len(self._rows) < len(self._table):
                self._table[len(self._rows)] = score
                self._rows[word] = len(self._rows)
            else:  # a single text with more words than are kept
                total += score * counts.pop(word)
        rows = np.fromiter(map(self._rows.__getitem__, counts), np.int64, len(counts))
        times = np.fromiter(counts.values(), np.float64, len(counts))
        total += times @ self._table[rows]
        total *= min(1.0, SCORE_WORDS / max(1.0, times.sum()))
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())


def gram_scores(words: list[str], weights: np.ndarray, size: int) -> Scores:
    """Scores of the n-grams of ``size`` in padded ``words``; each adds its row of ``weights`` to its n-grams."""
    place: dict[str, int] = {}
    at, of = array("q"), array("q")
    for row, word in enumerate(words):
        padded = f" {word} "
        for i in range(len(padded) - size + 1):
            at.append(place.setdefault(padded[i:i + size], len(place)))
            of.append(row)
    # One language at a time: a row of weights per n-gram found would take many times the model's memory.
    at, of = np.asarray(at), np.asarray(of)
    counts = [np.bincount(at, own[of], len(place)) for own in weights.T]
    return Scores.fit(list(place), np.stack(counts, axis=1))


def fit_language_model(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on a bounded sample of ``labelled`` (``doc_id``, ``text``, ``lang``).

    About ``rows`` whole rows with a text and a language are drawn by the hash of
    ``doc_id``, and Spark counts their words; the driver reads those counts as
    Arrow columns, so the size of the sample bounds the model whatever the size of
    the table.  Without usable rows the model knows no language.
    """
    usable = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    found = (hashed_sample(usable, "doc_id", rows).select("lang", word.alias("word"))
             .groupBy("word", "lang").count().orderBy("word").toArrow().combine_chunks())
    if not found.num_rows:
        return LanguageModel([], None, {})
    by_word, by_lang = (found[c].chunk(0).dictionary_encode() for c in ("word", "lang"))
    words, unsorted = by_word.dictionary.to_pylist(), by_lang.dictionary.to_pylist()
    languages = sorted(unsorted)
    column = np.array([languages.index(lang) for lang in unsorted])
    counts = np.zeros((len(words), len(languages)))
    counts[by_word.indices.to_numpy(), column[by_lang.indices.to_numpy()]] = found["count"].to_numpy()
    # Damped, so that a frequent word does not own its n-grams.
    grams = {size: gram_scores(words, np.sqrt(counts), size) for size in GRAMS}
    # A word seen once or twice says less than its n-grams do.
    often = np.flatnonzero(counts.sum(axis=1) >= 3)
    known = Scores.fit([words[i] for i in often], counts[often]) if len(often) else Scores({}, counts[:0])
    return LanguageModel(languages, known, grams)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to the rows of ``docs``, from ``text`` alone.

    A NULL, empty or letterless text, and any text under a model without
    languages, gives ``und`` and 0.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, lang_score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.predict(t) for t in texts]
        return pd.DataFrame(found, columns=["lang_pred", "lang_score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    found = free_name(docs, "language")
    return docs.select(*kept, predict("text").alias(found)).select(*kept, f"{found}.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four of five ids' labels."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 5))
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return (identify_language(docs.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")))
