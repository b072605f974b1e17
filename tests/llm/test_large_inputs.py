import pickle
import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from tickstack.llm import components, language, near_duplicates
from tickstack.llm.decontamination import drop_leaking
from tickstack.llm.packing import pack_documents
from tickstack.llm.encoding import tokenizer_path


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


def test_leaking_rows_go_by_their_own_text(spark):
    rng = random.Random(2)
    passages = [words(rng, 20) for _ in range(3)]
    rows = [(1, f"{words(rng, 30)} {passages[0]} {words(rng, 5)}"), (1, words(rng, 40)), (None, passages[1]), (None, words(rng, 9)),
            (2, None), (3, ""), (4, passages[2])]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, edits string")
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    kept = drop_leaking(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(map(str, (tuple(r)[:2] for r in kept.collect()))) == sorted(map(str, (rows[i] for i in (1, 3, 4, 5))))
    assert drop_leaking(docs, benchmark.limit(0)).count() == len(rows)


def test_bitmap_keeps_all_members(spark):
    docs = spark.range(-20_000, 20_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    ids = docs.filter("doc_id % 7 = 0").select("doc_id")
    passed = near_duplicates.only_members(docs, ids)
    assert ids.join(passed, "doc_id", "left_anti").count() == 0
    assert passed.count() < ids.count() + 400
    assert near_duplicates.only_members(docs, ids.limit(0)).count() == 0


def test_joins_of_near_duplicates_gather_nothing_in_the_driver(spark, monkeypatch):
    joined = []
    monkeypatch.setattr(components, "_saved", lambda edges, saved=components._saved: (joined.append(edges), saved(edges))[1])
    rng = random.Random(4)
    texts = [words(rng, 30) for _ in range(20)]
    docs = spark.createDataFrame([(i, texts[i % 20] + " more" * (i // 20)) for i in range(40)], "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs)
    assert found.filter("kept").count() == 20
    plans = [rows._jdf.queryExecution().executedPlan().toString() for rows in (found, *joined)]
    assert len(plans) > 4 and any("SortMergeJoin" in p for p in plans)
    assert not [p for p in plans if "Broadcast" in p]


def test_language_model_takes_little_more_memory_than_its_scores(spark):
    rng = random.Random(3)
    names = ["".join(rng.choices("abcdefgh", k=12)) for _ in range(20_000)]
    weights = np.ones((len(names), 40))
    tracemalloc.start()
    scores = language.gram_scores(names, weights, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores.table.shape == (8 ** 3 + 2 * 8 ** 2, 40)
    assert peak < 12 * len(names) * 12 * 8  # a weight per n-gram and language would be 40 times the n-grams

    model = language.fit_language_model(spark.createDataFrame([(1, "the and", "en"), (2, "der und", "de")],
                                                              "doc_id long, text string, lang string"))
    assert model.predict("the")[0] == "en" and len(pickle.dumps(model)) < 100_000
    assert pickle.loads(pickle.dumps(model)).predict("und") == model.predict("und")


def test_very_many_short_texts_pack_tightly(spark):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "").otherwise("a b c").alias("text"))
    packed = pack_documents(docs.coalesce(1), tokenizer_path("word_bpe_49k.json")).toPandas()
    assert packed.length.sum() == 30_000 + 30_000 * 4 and len(packed) == 60_000
    loads = packed.groupby("sequence_id").length.sum()
    assert loads.max() <= 4096 and np.mean(loads) > 0.9 * 4096
