"""Reading text tables and the hash splits that keep rows out of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``rows`` is called so."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def by_shuffle(rows: DataFrame) -> DataFrame:
    """``rows`` as a side of a join that shuffles both sides.

    For tables that grow with the documents: a broadcast would gather them in the
    driver, and its size limit counts compressed bytes, many times less than it takes there.
    """
    return rows.hint("merge")


def held_out(doc_id: Column, folds: int) -> Column:
    """True for the rows kept out of training: crc32 of the id as text, modulo ``folds``, is 0.

    A NULL id has no remainder and counts as held out, so nothing is learned from it.
    """
    remainder = F.crc32(doc_id.cast("string").cast("binary")) % F.lit(folds)
    return F.coalesce(remainder == 0, F.lit(True))


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` whole rows drawn by the hash of ``key``, or all where there are no more.

    The draw depends on the key alone, so a rerun or a recovered task sees the same rows.
    """
    total = rows.select(key).count()
    if total <= size:
        return rows
    share = int(size / total * 2 ** 32)
    return rows.filter(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(2 ** 32)) < share)
