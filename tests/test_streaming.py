"""Streaming jobs, replayed from small hand-built feeds with a stop and restart.

All rows here are made up for the tests.
"""

import datetime as dt
import json

import pytest

from tickstack import operators as ops
from tickstack import sources
from tickstack.sources.schemas import FORECAST_REQUESTS, PRICE_BARS, QUOTE_SNAPSHOTS
from tickstack.streaming import (
    start_board_updates, start_latest_quotes, start_quote_dedupe,
    start_request_status,
)
from tickstack.streaming.quotes import board_table, latest_quote_table

UTC = dt.timezone.utc


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).repartition(2).write.mode("overwrite").parquet(folder)


def _run(start):
    queries = start()
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def _ts(day, hour):
    return dt.datetime(2026, 12, day, hour, tzinfo=UTC)


def _bar(sym, day, close, recv, volume=100, low=1.0):
    return (sym, dt.date(2026, 12, day), close, close + 1, low, close, volume, 0.0, 0.0, recv)


def _quote(sid, sym, captured, received, price=None, name="Name Co", raw=None):
    payload = raw if raw is not None else json.dumps(
        {"symbol": sym, "quoteType": "EQUITY", "longName": name, "currentPrice": price,
         "regularMarketChange": 0.5, "regularMarketChangePercent": 1.0, "regularMarketVolume": 10,
         "marketCap": 1000, "currency": "USD", "exchange": "X", "regularMarketTime": 1})
    return (sid, sym, captured, received, payload)


def test_quote_streams_with_restart_equal_batch(spark, tmp_path):
    first = [_quote(1, "AAA", _ts(1, 15), _ts(1, 15), 10.0),
             _quote(2, "AAA", _ts(1, 16), _ts(1, 16), 11.0),
             _quote(3, "BBB", _ts(1, 15), _ts(1, 15), None, raw='{"symbol": "BBB", "currentPrice": 3')]
    second = [_quote(2, "AAA", _ts(1, 16), _ts(1, 16), 11.0),            # repeated snapshot
              _quote(4, "AAA", _ts(1, 14), _ts(2, 9), 9.0),              # late and older
              _quote(5, "BBB", _ts(1, 17), _ts(2, 9), 4.0, name=None),   # late and newer
              _quote(6, "CCC", _ts(1, 17), _ts(2, 9), None, raw="{}")]
    rows = first + second
    src = str(tmp_path / "src")
    _land(spark, first, QUOTE_SNAPSHOTS, f"{src}/a")
    starts = {
        "latest": lambda: start_latest_quotes(spark, f"{src}/*", str(tmp_path / "latest"),
                                              str(tmp_path / "rejects"), str(tmp_path / "c1"),
                                              max_files_per_trigger=1),
        "dedupe": lambda: start_quote_dedupe(spark, f"{src}/*", str(tmp_path / "dedupe"),
                                             str(tmp_path / "c2"), max_files_per_trigger=1),
    }
    for s in starts.values():
        _run(s)
    _land(spark, second, QUOTE_SNAPSHOTS, f"{src}/b")
    for s in starts.values():
        _run(s)
    batch = spark.createDataFrame(rows, QUOTE_SNAPSHOTS)
    expected = sources.latest_quotes(sources.parse_payloads(batch))
    latest = latest_quote_table(spark, str(tmp_path / "latest"))
    assert latest.exceptAll(expected).count() == 0 and expected.exceptAll(latest).count() == 0
    got = {r.symbol: r for r in latest.collect()}
    assert got["AAA"].snapshot_id == 2 and got["BBB"].snapshot_id == 5 and got["CCC"].current_price is None
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 1
    dedupe = spark.read.parquet(str(tmp_path / "dedupe"))
    assert dedupe.count() == 6 and dedupe.select("snapshot_id").distinct().count() == 6


def test_board_stream_equals_batch_snapshot(spark, tmp_path):
    board = spark.createDataFrame([(1, "AAA"), (2, "BBB"), (3, "ZZZ")], "position int, symbol string")
    clean = spark.createDataFrame([_bar("AAA", 31, 10.0, _ts(31, 21)), _bar("BBB", 31, 4.0, _ts(31, 21))],
                                  PRICE_BARS)
    rows = [_quote(1, "AAA", _ts(31, 15), _ts(31, 15), 10.0), _quote(2, "AAA", _ts(31, 16), _ts(31, 16), 12.0),
            _quote(3, "BBB", _ts(31, 15), _ts(31, 15), None, name=None), _quote(4, "AAA", _ts(31, 14), _ts(31, 18), 1.0)]
    src = str(tmp_path / "src")
    start = lambda: start_board_updates(spark, f"{src}/*", board, clean, "2026-12-31", str(tmp_path / "board"),
                                        str(tmp_path / "ckpt"), max_files_per_trigger=1)
    _land(spark, rows[:2], QUOTE_SNAPSHOTS, f"{src}/a")
    _run(start)
    _land(spark, rows[2:], QUOTE_SNAPSHOTS, f"{src}/b")
    _run(start)
    got = board_table(spark, str(tmp_path / "board"))
    latest = sources.latest_quotes(sources.parse_payloads(spark.createDataFrame(rows, QUOTE_SNAPSHOTS)))
    expected = ops.market_snapshot(board, clean, latest, "2026-12-31")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert {r.position: r.price for r in got.collect()} == {1: 12.0, 2: 4.0}


def test_request_stream_answers_each_request_once(spark, tmp_path):
    counts = spark.createDataFrame([("AAA", 350), ("BBB", 120)], "symbol string, n_bars bigint")
    reqs = [(i, _ts(1, 10 + i), 1, t) for i, t in enumerate(["aaa", "BBB ", "", None, "bbb", "ZZZ"])]
    src = str(tmp_path / "src")
    start = lambda: start_request_status(spark, f"{src}/*", counts, str(tmp_path / "out"), str(tmp_path / "ckpt"),
                                         max_files_per_trigger=1)
    _land(spark, reqs[:3], FORECAST_REQUESTS, f"{src}/a")
    _run(start)
    _land(spark, reqs[3:], FORECAST_REQUESTS, f"{src}/b")
    _run(start)
    _run(start)
    got = {r.request_id: (r.symbol, r.n_bars, r.status) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got == {0: ("AAA", 350, "ok"), 1: ("BBB ", 0, "no_data"), 2: ("", None, "empty_symbol"),
                   3: (None, None, "empty_symbol"), 4: ("BBB", 120, "insufficient_history"),
                   5: ("ZZZ", 0, "no_data")}
