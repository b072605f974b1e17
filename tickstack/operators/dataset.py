"""Training data: next-close labels, design rows, per-symbol scaling and splits.

Everything stays keyed by symbol, so the per-symbol statistics are window
aggregates over the partitioning the feature table already has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstack.operators.indicators import FEATURE_NAMES
from tickstack.operators.windows import by_symbol, whole_symbol

TRAIN, TEST = "train", "test"
TRAIN_FRACTION = 0.85
MIN_LABELLED = 300


def next_close_label(table: DataFrame) -> DataFrame:
    """Add ``target``, the next row's close; each symbol's last row is dropped."""
    w = by_symbol()
    return (table.withColumn("target", F.lead("close").over(w))
            .withColumn("_next", F.lead("trade_date").over(w))
            .filter(F.col("_next").isNotNull()).drop("_next"))


def feature_rows(table: DataFrame) -> DataFrame:
    """Design rows: ``symbol, trade_date, features, target``, no raw bar columns."""
    return next_close_label(table).select("symbol", "trade_date", "features", "target")


def _zscore(x: Column, mean: Column, sd: Column) -> Column:
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(sd == 0, F.lit(0.0))
            .otherwise((x - mean) / sd))


def standardize(rows: DataFrame, fit_on: Column | None = None,
                width: int = len(FEATURE_NAMES)) -> DataFrame:
    """Z-score each position of ``features`` per symbol with the population deviation.

    Statistics come from all of a symbol's rows, or from the rows where
    ``fit_on`` holds; they apply to every row.  A position constant on the
    fitted rows gives 0; NULL stays NULL and is not counted.
    """
    feats = F.col("features")
    n = width
    w = whole_symbol()
    stats = {}
    for i in range(n):
        x = feats[i] if fit_on is None else F.when(fit_on, feats[i])
        stats[f"_m{i}"] = F.avg(x).over(w)
        stats[f"_s{i}"] = F.stddev_pop(x).over(w)
    scaled = rows.withColumns(stats)
    z = F.array(*[_zscore(feats[i], F.col(f"_m{i}"), F.col(f"_s{i}")) for i in range(n)])
    return scaled.withColumn("features", z).drop(*stats)


def chrono_split(labelled: DataFrame, train_fraction: float = TRAIN_FRACTION,
                 min_rows: int = MIN_LABELLED) -> DataFrame:
    """Number each symbol's labelled rows by date; the first floor(f * n) are 'train'.

    Symbols with fewer than ``min_rows`` labelled rows are dropped.
    """
    n = F.count(F.lit(1)).over(whole_symbol())
    rn = F.row_number().over(by_symbol())
    return (labelled.withColumn("_n", n).filter(F.col("_n") >= min_rows)
            .withColumn("row_number", rn.cast("int"))
            .withColumn("split", F.when(F.col("row_number") <= F.floor(F.lit(train_fraction) * F.col("_n")),
                                        F.lit(TRAIN)).otherwise(F.lit(TEST)))
            .drop("_n"))


def shared_cutoff_split(labelled: DataFrame, cutoff, min_rows: int = MIN_LABELLED) -> DataFrame:
    """'train' on or before one cutoff date for every symbol, 'test' after it."""
    if isinstance(cutoff, str):
        cutoff = dt.date.fromisoformat(cutoff)
    n = F.count(F.lit(1)).over(whole_symbol())
    return (labelled.withColumn("_n", n).filter(F.col("_n") >= min_rows).drop("_n")
            .withColumn("split", F.when(F.col("trade_date") <= F.lit(cutoff), F.lit(TRAIN))
                        .otherwise(F.lit(TEST))))


def training_rows(table: DataFrame, train_fraction: float = TRAIN_FRACTION,
                  min_rows: int = MIN_LABELLED, fit_on_train_only: bool = False) -> DataFrame:
    """Standardized design rows with their split, for symbols fit to train on.

    Keeps symbols with at least ``min_rows`` labelled rows and no feature that
    is NULL on all of their rows.  ``table`` is a gap-filled feature table, in
    which a position is NULL on every row of a symbol or on none, so one flag
    per row ("any element NULL") aggregated per symbol finds those symbols.
    All of it is window work over one partitioning by symbol.
    """
    labelled = feature_rows(table)
    has_null = F.exists(F.col("features"), lambda x: x.isNull()).cast("int")
    usable = (labelled.withColumn("_bad", F.max(has_null).over(whole_symbol()))
              .filter(F.col("_bad") == 0).drop("_bad"))
    split = chrono_split(usable, train_fraction, min_rows)
    fit_on = (F.col("split") == TRAIN) if fit_on_train_only else None
    return (standardize(split, fit_on)
            .select("symbol", "trade_date", "split", "features", "target"))
