"""The training corpus job: from raw documents to packed sequences.

Each stage takes the documents that the one before it kept and returns those it
keeps; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.llm.decontamination import drop_leaking
from tickstack.llm.encoding import tokenizer_path
from tickstack.llm.language import UNDETERMINED, fit_language_model, identify_language
from tickstack.llm.near_duplicates import near_duplicates
from tickstack.llm.packing import pack_documents
from tickstack.llm.quality import fit_quality, score_quality
from tickstack.llm.tables import by_shuffle, read
from tickstack.session import fresh_path

DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text is in one of the labelled languages."""
    found = identify_language(docs.select(*DOCUMENT), fit_language_model(docs))
    return found.filter(F.col("lang_pred") != UNDETERMINED).select(*DOCUMENT)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the rules learned from the quality labels accept."""
    scored = score_quality(docs.select(*DOCUMENT), fit_quality(docs, read(spark, data_dir, "labels")))
    return scored.filter("quality_pred = 1").select(*DOCUMENT)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = by_shuffle(near_duplicates(docs).filter("kept").select("doc_id").distinct())
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.doc_id), "left_semi").select(*DOCUMENT)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark passage."""
    return drop_leaking(docs, read(spark, data_dir, "benchmark")).select(*DOCUMENT)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark leaks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written as Parquet to the shared folder and read again."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
