import datetime as dt

from pyspark.sql import functions as F

from tickstack import sources
from tickstack.operators.point_in_time import request_history
from tickstack.operators.trading_days import missing_runs


def test_later_deliveries_change_no_earlier_answer(spark, sf001):
    requests = sources.normalize_symbols(sources.forecast_requests(spark, sf001), "user_id", "requested_at")
    bars, quotes = sources.price_bars(spark, sf001), sources.quote_snapshots(spark, sf001)
    cut = F.lit("2026-11-15 12:00:00").cast("timestamp")
    known = request_history(requests, bars.filter(F.col("received_at") <= cut), quotes.filter(F.col("received_at") <= cut))
    whole = request_history(requests, bars, quotes)
    early = F.col("requested_at") <= cut
    assert 0 < whole.filter(early).count() < whole.count()
    assert known.filter(early).exceptAll(whole.filter(early)).count() == 0


def test_runs_around_holidays_and_listings(spark):
    days = [dt.date(2026, 3, d) for d in range(1, 11)]
    traded = {"A": range(10), "B": [0, 1, 2, 6, 7, 9], "C": [4, 5, 8], "D": [0, 1, 2, 3, 4, 5, 6, 7, 9], "E": [3]}
    holiday = 2  # only two of the five symbols trade on it
    bars = [(s, days[i]) for s, own in traded.items() for i in own if i != holiday or s in "A"]
    clean = spark.createDataFrame(bars, "symbol string, trade_date date")
    rejected = spark.createDataFrame([("B", days[4]), ("B", days[4]), ("B", days[2]), ("D", days[8]), ("E", days[9])],
                                     "symbol string, trade_date date")
    found = sorted(map(tuple, missing_runs(clean, rejected).collect()))
    assert found == [("B", days[3], days[5], 3, 1), ("B", days[8], days[8], 1, 0), ("C", days[6], days[7], 2, 0),
                     ("D", days[8], days[8], 1, 1)]
    assert missing_runs(clean.limit(0), rejected).count() == 0
