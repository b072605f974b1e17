import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tickstack import operators as ops


def _rows(spark, n, symbol="A"):
    feats = [[float(i), 1.0] + [float(i % 3)] * 121 for i in range(n)]
    rows = [(symbol, dt.date(2020, 1, 1) + dt.timedelta(days=i), float(100 + i), feats[i]) for i in range(n)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, close double, features array<double>")


def test_split_301_bars(spark):
    labelled = ops.next_close_label(_rows(spark, 301))
    assert labelled.count() == 300
    split = ops.chrono_split(labelled).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in split} == {"train": 255, "test": 45}
    assert ops.chrono_split(ops.next_close_label(_rows(spark, 300))).count() == 0


def test_standardize_example_and_law(spark):
    rows = spark.createDataFrame([("A", dt.date(2020, 1, d), [float(d), 5.0, None], 1.0) for d in (1, 2, 3)],
                                 "symbol string, trade_date date, features array<double>, target double")
    got = sorted(ops.standardize(rows, width=3).collect(), key=lambda r: r.trade_date)
    assert [r.features[0] for r in got] == pytest.approx([-1.224745, 0, 1.224745], abs=1e-6)
    assert all(r.features[1] == 0.0 and r.features[2] is None for r in got)
    split = ops.chrono_split(ops.next_close_label(_rows(spark, 400)))
    z = ops.standardize(split.select("symbol", "trade_date", "features", "target", "split"),
                        F.col("split") == "train").filter("split = 'train'").toPandas()
    first = np.array([f[0] for f in z.features])
    assert first.mean() == pytest.approx(0, abs=1e-9) and first.std() == pytest.approx(1, abs=1e-9)


def test_shared_cutoff(spark):
    split = ops.shared_cutoff_split(ops.next_close_label(_rows(spark, 400)), "2020-06-30").toPandas()
    assert split[split.split == "train"].trade_date.max() < split[split.split == "test"].trade_date.min()
