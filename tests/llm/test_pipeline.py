import corpus_pipeline
from tickstack.llm.tables import read


def test_every_stage_keeps_documents_and_packs_the_rest(spark, odd, tmp_path):
    docs = read(spark, odd, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns
        kept.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        counts.append(docs.count())
    assert all(a > b > 0.8 * a for a, b in zip(counts, counts[1:])), counts
    packed = corpus_pipeline.packed(spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == counts[-1]
