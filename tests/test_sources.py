import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.helpers import assert_close
from tickstack import sources

BARS = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_clean_and_quarantine_match_brute_force(spark, request, table):
    data_dir = request.getfixturevalue(table)
    raw = sources.price_bars(spark, data_dir)
    exp_clean, exp_bad = brute.clean_bars(raw.toPandas())
    got_clean = sources.clean_bars(raw).toPandas()
    assert_close(got_clean, exp_clean, ["symbol", "trade_date"], BARS, rtol=0, atol=0)
    merged = got_clean.merge(exp_clean, on=["symbol", "trade_date"])
    assert (merged["received_at_x"] == merged["received_at_y"]).all()
    got_bad = sources.quarantine_bars(raw).toPandas()
    key = ["symbol", "trade_date", "received_at"]
    both = got_bad.merge(exp_bad, on=key, how="outer", indicator=True)
    assert (both["_merge"] == "both").all()
    assert (both["reason_x"] == both["reason_y"]).all()


def test_nan_prices_become_null_and_are_not_invalid(spark):
    nan = float("nan")
    ts = dt.datetime(2026, 1, 2, 21, tzinfo=dt.timezone.utc)
    rows = [("A", dt.date(2026, 1, 2), nan, nan, nan, nan, None, 0.0, 0.0, ts),
            ("B", dt.date(2026, 1, 2), 1.0, 1.0, 1.0, 0.0, 5, 0.0, 0.0, ts),
            ("C", dt.date(2026, 1, 2), 1.0, 0.5, 0.9, 0.8, 5, 0.0, 0.0, ts),
            ("D", dt.date(2026, 1, 2), 1.0, 1.5, 0.9, 1.2, -5, 0.0, 0.0, ts)]
    from tickstack.sources.schemas import PRICE_BARS
    raw = spark.createDataFrame(rows, PRICE_BARS)
    clean = {r.symbol: r for r in sources.clean_bars(raw).collect()}
    assert set(clean) == {"A"}
    assert clean["A"].close is None and clean["A"].volume is None
    bad = {r.symbol: r.reason for r in sources.quarantine_bars(raw).collect()}
    assert bad == {"B": "non_positive_price", "C": "high_below_low", "D": "negative_volume"}


def test_latest_delivery_wins_whatever_the_order(spark):
    from tickstack.sources.schemas import PRICE_BARS
    d = dt.date(2026, 3, 2)
    t0 = dt.datetime(2026, 3, 2, 21, tzinfo=dt.timezone.utc)
    rows = [("X", d, 1.0, 2.0, 1.0, 1.5, 10, 0.0, 0.0, t0 + dt.timedelta(hours=h)) for h in (5, 0, 9)]
    rows[2] = ("X", d, 1.0, 2.0, 1.0, 1.9, 12, 0.0, 0.0, t0 + dt.timedelta(hours=9))
    raw = spark.createDataFrame(rows + rows[:1], PRICE_BARS).repartition(3)
    (only,) = sources.clean_bars(raw).collect()
    assert only.close == 1.9 and only.volume == 12


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_quotes_scan_matches_json_module(spark, request, table):
    data_dir = request.getfixturevalue(table)
    snaps = sources.quote_snapshots(spark, data_dir)
    got = sources.scan_quotes(snaps).toPandas().set_index("snapshot_id")
    assert got.index.is_unique
    assert len(got) == snaps.select("snapshot_id").distinct().count()
    raw = snaps.dropDuplicates(["snapshot_id"]).toPandas()
    for row in raw.itertuples(index=False):
        ok, fields = brute.parse_quote(row.payload)
        g = got.loc[row.snapshot_id]
        assert bool(g.payload_ok) == ok, row.payload
        for k, v in fields.items():
            gv = g[k]
            if v is None:
                assert gv is None or (isinstance(gv, float) and math.isnan(gv)), (k, row.payload)
            elif isinstance(v, str):
                assert gv == v
            else:
                assert float(gv) == pytest.approx(float(v), rel=1e-15), (k, row.payload)


def test_quotes_latest_picks_greatest_capture(spark, sf001):
    snaps = sources.quote_snapshots(spark, sf001)
    parsed = sources.parse_payloads(snaps).toPandas()
    ok = parsed[parsed.payload_ok].sort_values(["captured_at", "snapshot_id"])
    expected = ok.drop_duplicates("symbol", keep="last").set_index("symbol")
    got = sources.latest_quotes(sources.parse_payloads(snaps)).toPandas().set_index("symbol")
    assert sorted(got.index) == sorted(expected.index)
    assert (got.loc[expected.index, "snapshot_id"] == expected["snapshot_id"]).all()


def test_symbol_normalize_full_case_mapping(spark):
    texts = ["ß", "ﬁx", "ı", "ＤＫＹＺ", " abc", "abc ", "", None, "$aapl", "Brk.b"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "request_id bigint, symbol_text string")
    got = {r.request_id: (r.symbol, r.accepted) for r in sources.normalize_symbols(df).collect()}
    for i, t in enumerate(texts):
        expected = None if t is None else t.upper()
        assert got[i] == (expected, bool(t)), t


def test_period_fallback(spark):
    rows = []
    for sym, days in (("RECENT", ["2026-06-01", "2026-06-02"]),
                      ("OLD", ["2015-01-05", "2015-01-06", "2015-01-07"]),
                      ("BOTH", ["2015-01-05", "2026-06-01"])):
        for d in days:
            rows.append((sym, dt.date.fromisoformat(d), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0))
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, open double, high double, "
                                 "low double, close double, volume bigint, dividends double, stock_splits double")
    got = sources.period_fallback(bars, None, "2026-12-31").toPandas()
    counts = got.groupby("symbol").size().to_dict()
    assert counts == {"RECENT": 2, "OLD": 3, "BOTH": 1}
    assert got[got.symbol == "OLD"].in_period.eq(False).all()
    scan = sources.bars_scan(bars, spark.createDataFrame([("OLD",), ("BOTH",), ("BOTH",)], "symbol string"),
                             "2026-12-31")
    assert scan.count() == 1


def test_latest_bar_keeps_null_close(spark):
    bars = spark.createDataFrame(
        [("A", dt.date(2026, 12, 30), 1.0), ("A", dt.date(2026, 12, 31), None), ("A", dt.date(2027, 1, 4), 3.0)],
        "symbol string, trade_date date, close double").withColumns(
        {c: F.lit(1.0) for c in ("open", "high", "low", "dividends", "stock_splits")}).withColumn(
        "volume", F.lit(1).cast("bigint"))
    (row,) = sources.latest_bar(bars, "2026-12-31").collect()
    assert row.trade_date == dt.date(2026, 12, 31) and row.close is None


def test_quote_payloads_must_be_one_strict_object(spark):
    payloads = ['{"currentPrice": 1.5} junk', "{'currentPrice': 1.5}", '{"marketCap": 2.5E9, "regularMarketVolume": 1234.0} \n']
    rows = [(i, "X", None, None, p) for i, p in enumerate(payloads)]
    snaps = spark.createDataFrame(rows, "snapshot_id long, symbol string, captured_at timestamp, received_at timestamp, "
                                        "payload string")
    got = {r.snapshot_id: r for r in sources.parse_payloads(snaps).collect()}
    assert [got[i].payload_ok for i in range(3)] == [False, False, True]
    assert (got[2].market_cap, got[2].volume, got[0].current_price) == (2_500_000_000, 1234, None)
