"""Connected components of an edge table by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstack.llm.tables import by_shuffle
from tickstack.session import fresh_path


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    """(a, b, least): every pair with the smallest id among ``a`` and all its neighbours."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return pairs.join(by_shuffle(least), "a")


def _saved(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """Write an edge table to the shared folder, which cuts its lineage; its rows' number and hash."""
    spark = edges.sparkSession
    path = fresh_path(spark, "edges")
    edges.write.parquet(path)
    saved = spark.read.schema("a long, b long").parquet(path)
    return saved, tuple(saved.select(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every id in ``edges`` (``a``, ``b``): the smallest id it is connected with.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest id among them; it ends when the edges no longer change.  Minima are
    combined before the shuffle, so a node with very many neighbours is no hot group.
    """
    edges, state = _saved(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .distinct())
    while state[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _least_neighbour(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = _least_neighbour(larger.filter("a != b").distinct())
        hung = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            smaller.select("a", F.col("least").alias("b")))
        before = state
        edges, state = _saved(hung.filter("a != b").distinct())
        if state == before:
            break
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
