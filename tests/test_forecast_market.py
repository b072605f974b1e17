import datetime as dt
import math

import numpy as np
import pytest

from tickstack import operators as ops


def _profile(spark, n=400):
    return spark.createDataFrame([(f"S{i:04d}", f"Name {i}", 10.0 + i, 500) for i in range(n)],
                                 "symbol string, company_name string, current_price double, data_points bigint")


def test_market_snapshot_rules(spark):
    board = spark.createDataFrame([(1, "AAA"), (2, "BBB"), (3, "CCC")], "position int, symbol string")
    clean = spark.createDataFrame([("AAA", dt.date(2026, 12, 31), 10.0), ("BBB", dt.date(2026, 12, 31), 20.0),
                                   ("CCC", dt.date(2026, 12, 30), 30.0)],
                                  "symbol string, trade_date date, close double")
    latest = spark.createDataFrame([("AAA", None, None, None, None, None, None), ("BBB", "B Corp", 21.0, -1.0, -0.5, 7, 0),
                                    ("CCC", "C", 31.0, 1.0, 1.0, 1, 1)],
                                   "symbol string, long_name string, current_price double, change double, "
                                   "change_percent double, volume bigint, market_cap bigint")
    got = {r.position: r for r in ops.market_snapshot(board, clean, latest, "2026-12-31").collect()}
    assert set(got) == {1, 2}
    assert (got[1].name, got[1].price, got[1].change, got[1].volume, got[1].market_cap) == ("AAA", 10.0, 0.0, 0, 0)
    assert (got[2].name, got[2].price) == ("B Corp", 21.0)
    report = {r.position: r for r in ops.market_report(ops.market_snapshot(board, clean, latest, "2026-12-31")).collect()}
    assert report[2].market_cap_b == "N/A"


def test_checked_broadcast_falls_back_above_its_bound(spark):
    from tickstack.operators.joins import checked_broadcast
    left = spark.range(50).withColumnRenamed("id", "k")
    right = spark.range(30).withColumnRenamed("id", "k")
    small = left.join(checked_broadcast(right, 100), "k")
    large = left.join(checked_broadcast(right, 10), "k")
    hinted = small._jdf.queryExecution().optimizedPlan().toString()
    unhinted = large._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in hinted.lower() and "broadcast" not in unhinted.lower()
    assert small.count() == large.count() == 30
