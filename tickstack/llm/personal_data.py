"""Finding and sanitising personal data, also in words that give it away.

Emails, IP addresses, card and phone numbers are found by their form.  Each value is
a protected entity.  How strongly another word reveals it is estimated from the
corpus: the words near the entity are counted with it, and everywhere, and

    share = log2(p(entity | word) / p(entity)) / log2(1 / p(entity))

is the part of the information in the entity that the word discloses: 0 for an
unrelated word, 1 for one that occurs only with the entity.  In documents that hold
the entity, words beyond one threshold are generalised and beyond another removed.

Everything is a column expression, an aggregation or a join.  Only documents that
hold personal data, by their text's hash, and the words near it take part in joins.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.llm.tables import read
from tickstack.session import fresh_path

#: Each kind's form.  Possessive repetition and the looks behind leave out only attempts that must
#: fail, so that a long run of digits or letters is read once.
FORMS = {
    "email": r"[A-Za-z0-9._%+-](?:(?<![A-Za-z0-9._%+-]{2})|(?<=\G.))[A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}+",
    "card": r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A sign that a text must contain to hold a form, where it is not a digit.
_SIGNS = {"email": "@", "phone": "+"}
_IP_PARTS = r"^(?:0*+(?:|[1-9][0-9]?|1[0-9][0-9]|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"
GENERALIZED, REMOVED = "generalized", "removed"

#: Between words: ASCII punctuation and white space.
_BETWEEN = string.punctuation + string.whitespace
_APART = r"[\p{Punct}\s]"
LEAST_LETTERS = 3
#: Characters on either side of an entity whose words count as near.
NEAR_CHARS = 80
#: Different surroundings in which a word and an entity must have met.
LEAST_CONTEXTS = 3
GENERALIZE_SHARE, REMOVE_SHARE = 0.8, 0.9

SPAN = "struct<kind:string,start:int,stop:int,value:string>"


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of a kind's form is one."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(_IP_PARTS)
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _placed(kind: str, text: Column, matches: Column, pattern: Column) -> Column:
    """Spans of all valid ``matches`` of ``pattern`` in ``text``; places follow from the stretches between them."""
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["between"])
        stop = start + F.length(match["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), stop.alias("stop"), match["value"].alias("value"))
        return F.struct(stop.alias("at"), F.when(_valid(kind, match["value"]), F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    pairs = F.arrays_zip(between.alias("between"), matches.alias("value"))
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(F.size(matches) > 0, found).otherwise(none)


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (NULL as empty) and ``spans`` of emails, IPs, cards and phones, in that order, then by place."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Most texts hold no sign of any form, which is seen much faster than that they hold no match.
    digits = texts.withColumn("_digits", F.col("text").rlike("[0-9]"))

    def matches(kind: str) -> Column:
        sign = F.contains("text", F.lit(_SIGNS[kind])) if kind in _SIGNS else F.col("_digits")
        return F.when(sign, F.regexp_extract_all("text", F.lit(FORMS[kind]), F.lit(0))).alias(f"_{kind}")

    matched = digits.select("doc_id", "text", *map(matches, FORMS))
    return matched.select("doc_id", "text", F.concat(*(
        _placed(kind, F.col("text"), F.col(f"_{kind}"), F.lit(form)) for kind, form in FORMS.items())).alias("spans"))


def _entity(span: Column) -> Column:
    """What a span names, however it is written."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    return F.concat(span["kind"], F.lit(":"), F.when(span["kind"].isin("card", "phone"), digits).otherwise(F.lower(span["value"])))


def _words(text: Column) -> Column:
    """Distinct lower-case words of a text, short ones and an empty one included."""
    return F.array_distinct(F.split(F.translate(F.lower(text), _BETWEEN, " " * len(_BETWEEN)), " "))


def _near_words(text: Column, span: Column) -> Column:
    """Words close to a span, without any that its outer edge may cut or that belong to another form."""
    before = F.substring(text, F.greatest(span["start"] - NEAR_CHARS, F.lit(0)) + 1, F.least(span["start"], F.lit(NEAR_CHARS)))
    before = F.when(span["start"] > NEAR_CHARS, F.regexp_replace(before, r"^\S+", "")).otherwise(before)
    after = F.regexp_replace(F.substring(text, span["stop"] + 1, F.lit(NEAR_CHARS)), r"\S+$", "")
    around = F.concat(before, F.lit(" "), after)
    for form in FORMS.values():
        around = F.regexp_replace(around, form, " ")
    return F.filter(_words(around), lambda w: F.length(w) >= LEAST_LETTERS)


def _protected(found: DataFrame) -> DataFrame:
    """A row for each document and entity in it: ``text_key``, ``entity`` and the ``words`` near it."""
    near = F.transform("spans", lambda s: F.struct(_entity(s).alias("entity"),
                                                   _near_words(F.col("text"), s).alias("words")))
    mentions = found.filter(F.size("spans") > 0).select(F.md5("text").alias("text_key"), near.alias("mentions"))
    return (mentions.select("text_key", "mentions", F.explode(F.array_distinct("mentions.entity")).alias("entity"))
            .select("text_key", "entity", F.array_distinct(F.flatten(F.transform(
                F.filter("mentions", lambda m: m["entity"] == F.col("entity")), lambda m: m["words"]))).alias("words")))


def revealing_words(docs: DataFrame, protected: DataFrame) -> DataFrame:
    """``entity``, ``word`` and ``share`` for words that met an entity of ``protected`` in several surroundings."""
    spark = docs.sparkSession
    met = (protected.select("entity", F.xxhash64("words").alias("around"), F.explode("words").alias("word"))
           .groupBy("entity", "word", "around").agg(F.count("*").alias("times"))
           .groupBy("entity", "word").agg(F.sum("times").alias("together"), F.count("*").alias("contexts"))
           .filter(F.col("contexts") >= LEAST_CONTEXTS))
    path = fresh_path(spark, "met-words")
    met.write.parquet(path)
    met = spark.read.schema(met.schema).parquet(path)
    entities = protected.groupBy("entity").agg(F.count("*").alias("entity_docs"))
    words = (docs.select(F.explode(_words(F.col("text"))).alias("word")).filter(F.length("word") >= LEAST_LETTERS)
             .groupBy("word").agg(F.count("*").alias("word_docs")))
    total = F.lit(docs.count())
    share = (F.log2(total * F.col("together") / (F.col("entity_docs") * F.col("word_docs")))
             / F.nullif(F.log2(total / F.col("entity_docs")), F.lit(0.0)))
    return met.join(entities, "entity").join(words, "word").select("entity", "word", share.alias("share"))


def _any_of(words: Column) -> Column:
    """A pattern for whole words of a list; NULL for an empty one."""
    return F.when(F.size(words) > 0, F.concat(
        F.lit(f"(?iu)(?<=^|{_APART})(?:"), F.array_join(F.array_sort(words), "|"), F.lit(f")(?=$|{_APART})")))


def _sanitized(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind, or by nothing if it is to be removed."""
    def add(state: Column, span: Column) -> Column:
        label = F.when(span["kind"] == REMOVED, F.lit("")).otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(before, label)))
                        .otherwise(state["parts"]).alias("parts"))

    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(by_place, start, add, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))


def sanitize(docs: DataFrame, generalize: float = GENERALIZE_SHARE, remove: float = REMOVE_SHARE) -> DataFrame:
    """Personal data in every row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``spans`` and the ``sanitized`` text.

    Spans are (``kind``, ``start``, ``stop``, ``value``) in code points, ``stop``
    excluded: by kind (email, ip, card, phone, then ``generalized`` and
    ``removed`` words), then by place.  Matches of a form are taken from the left
    without overlap, and those that fail its test are dropped.  In the sanitised
    text a span becomes its kind in brackets, and a removed word nothing.

    A NULL text counts as empty and has no spans.  Repeated rows are each
    returned, NULL ids are carried, an empty table gives no rows, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    found = personal_spans(docs)
    path = fresh_path(spark, "protected")
    protected = _protected(found)
    protected.write.parquet(path)
    protected = spark.read.schema(protected.schema).parquet(path)

    telling = revealing_words(docs, protected).filter(F.col("share") >= generalize)
    by_entity = telling.groupBy("entity").agg(
        F.collect_set(F.when(F.col("share") < remove, F.col("word"))).alias("general"),
        F.collect_set(F.when(F.col("share") >= remove, F.col("word"))).alias("removed"))
    by_text = (protected.select("text_key", "entity").distinct().join(by_entity, "entity").groupBy("text_key")
               .agg(F.array_distinct(F.flatten(F.collect_list("general"))).alias("general"),
                    F.array_distinct(F.flatten(F.collect_list("removed"))).alias("removed"))
               .select("text_key", _any_of(F.array_except("general", "removed")).alias("_general"),
                       _any_of(F.col("removed")).alias("_removed")))

    clean = found.filter(F.size("spans") == 0).select("doc_id", "spans", F.col("text").alias("sanitized"))
    marked = found.filter(F.size("spans") > 0).withColumn("text_key", F.md5("text")).join(by_text, "text_key", "left")
    words = {}
    for kind, pattern in ((GENERALIZED, "_general"), (REMOVED, "_removed")):
        matches = F.regexp_extract_all("text", F.col(pattern), F.lit(0))
        marked = marked.withColumn(f"{pattern}_words", F.coalesce(matches, F.array().cast("array<string>")))
        words[kind] = F.filter(_placed(kind, F.col("text"), F.col(f"{pattern}_words"), F.col(pattern)), lambda w: ~F.exists(
            "spans", lambda s: (s["start"] < w["stop"]) & (w["start"] < s["stop"])))
    marked = marked.select("doc_id", "text", F.concat("spans", *words.values()).alias("spans"))
    return clean.union(marked.select("doc_id", "spans", _sanitized(F.col("text"), F.col("spans")).alias("sanitized")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts by kind, and all spans as ``kind:start:stop``."""
    found = sanitize(read(spark, data_dir, "documents")).select("doc_id", "spans")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*FORMS))
    return found.select("doc_id", *map(count, FORMS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
